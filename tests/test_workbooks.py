"""Workbook decoding: exact round trip of a workbook the test writes, and
exactly-once incremental ingest across restarts."""

from __future__ import annotations

import io
import zipfile
from sunmeter.streaming import ingest

FILES_SCHEMA = "path string, content binary"


def _inline(ref, text):
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def make_workbook(sheets: list[tuple[str, str]], shared: list[str] = ()) -> bytes:
    """A minimal .xlsx with the given (name, sheetData xml) sheets."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><numFmts count="1"><numFmt numFmtId="164" '
                   'formatCode="dd/mm/yyyy hh:mm"/></numFmts><cellXfs count="3"><xf numFmtId="0"/>'
                   '<xf numFmtId="22"/><xf numFmtId="164"/></cellXfs></styleSheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{data}</sheetData></worksheet>")
    return buf.getvalue()


# Invented telemetry: a header, a full row, a sparse row with an error cell and a
# custom date style, and a row with no cells at all.
INVERTERS = ('<row r="1">' + _inline("A1", "sample_time") + _inline("B1", "INV01 - PowerActive")
             + _inline("C1", "INV01 - Temperature") + _inline("D1", "Notes") + "</row>"
             '<row r="2"><c r="A2" s="1"><v>44197.0</v></c><c r="B2"><v>5</v></c><c r="C2"><v>12.375</v></c>'
             '<c r="D2" t="s"><v>0</v></c></row>'
             '<row r="4"><c r="A4" s="2"><v>44197.50000578</v></c><c r="C4" t="e"><v>#N/A</v></c></row>'
             '<row r="5"></row>')
EXPECTED = [
    ("f1", "Inverters", 0, 0, ["sample_time", "INV01 - PowerActive", "INV01 - Temperature", "Notes"],
     ["text", "text", "text", "text"], None),
    ("f1", "Inverters", 0, 1, ["2021-01-01 00:00:00", "5", "12.375", "ok"], ["datetime", "int", "float", "text"], None),
    ("f1", "Inverters", 0, 3, ["2021-01-01 12:00:00", None, "#N/A"], ["datetime", "blank", "error"], None),
    ("f1", "Inverters", 0, 4, [], [], None),
    ("f1", "Bad", 1, None, None, None, "error"),
    ("f2", None, None, None, None, None, "error"),
]


def _decoded(df):
    out = []
    for r in df.collect():
        err = None if r.error is None else "error"
        out.append((r.path, r.sheet, r.sheet_idx, r.row_idx, r.cells, r.kinds, err))
    return sorted(out, key=lambda t: (t[0], -1 if t[2] is None else t[2], -1 if t[3] is None else t[3]))


def test_incremental_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    wb = lambda n: bytearray(make_workbook([("Inverters", '<row r="1">' + _inline("A1", f"h{n}") + "</row>")]))
    batches = [[("a", wb(1)), ("b", wb(2))], [("c", wb(3))], [("a", wb(1)), ("d", wb(4))]]

    def land(i):
        spark.createDataFrame(batches[i], FILES_SCHEMA).coalesce(1).write.parquet(str(landing / f"part{i}"))

    def run():
        stream = spark.readStream.schema(FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(landing) + "/*")
        ingest.start_incremental_ingest(stream, table, checkpoint).awaitTermination()

    land(0)
    run()
    land(1)
    land(2)
    run()
    run()
    rows = sorted((r.path, r.cells[0]) for r in ingest.decoded_table(spark, table).collect())
    assert rows == [("a", "h1"), ("b", "h2"), ("c", "h3"), ("d", "h4")]


