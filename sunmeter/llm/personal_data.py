"""Finding personal data by anchors and local parsers.

One Aho-Corasick pass over a text finds the places where personal data can
be: at-signs, plus signs, colons, digits, URL schemes, the fixed beginnings of
access keys, and identifier cues such as ``password`` or ``account``.  A small
parser for each kind then expands the anchor to the item's boundaries and
validates it.  Every kind's items are the leftmost non-overlapping ones; what
fails its validation is dropped as a whole.  Items of different kinds may
overlap.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame

# Kinds in output order.  The first four are plain formats with counts of their own.
KINDS = ("email", "ip", "card", "phone", "login", "secret", "key", "private_key", "iban", "ssn", "ipv6", "tel",
         "account", "address")
BASE_KINDS = KINDS[:4]

# Words before a secret, a phone number and an account number.
CUES = {
    "secret": ("password", "passwd", "passphrase", "pwd", "token", "secret", "api_key", "api-key", "apikey",
               "access_key"),
    "tel": ("phone", "tel", "mobile", "fax", "call"),
    "account": ("account", "acct", "passport"),
}
# How access keys begin.
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "xoxb-", "xoxp-", "sk_live_",
              "AIza", "eyJ")
# Characters in each country's international bank account numbers.
IBAN_LENGTHS = dict(re.findall(
    "([A-Z]{2})([0-9]{2})",
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 "
    "LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 "
    "SI19 SK24 SM27 SV28 TN24 TR26 UA29 VA22 VG24 XK20"))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HEX_OR_COLON = frozenset("0123456789abcdefABCDEF:")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@")
SECRET = re.compile(r"[\"']?(?:\s{0,3}[=:]\s{0,3}|\s{1,3}(?:is|was):?\s{1,3})[\"']?"
                    r"([^\s\"'<>,;()]{5,}[^\s\"'<>,;().:?])")
KEY = re.compile(r"(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{22,}|"
                 r"xox[bp]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}(?:\.[A-Za-z0-9_-]{10,}){2})"
                 r"(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----"
                         r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z0-9 ]{1,40}-----)?")
SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
# Ten digits written as in North America, and any number that follows a cue.
TEL = re.compile(r"[2-9][0-9]{2}(?:\) ?[2-9][0-9]{2}[ .-]|([.-])[2-9][0-9]{2}\1)[0-9]{4}(?![0-9.-][0-9]|[0-9])")
CUED_TEL = re.compile(r"(?:\s(?:number|no\.?|us|me|at|is)){0,3}[.:]?\s{0,3}(\(?[0-9][ ()./0-9-]{5,18}[0-9])(?![0-9])")
ACCOUNT = re.compile(r"(?:\s(?:number|no\.?|id|is)){0,3}\s?[.:#]{0,2}\s{0,3}"
                     r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")
ADDRESS = re.compile(r"[0-9]{1,5}[A-Za-z]? (?:[A-Z][A-Za-z'.]{0,20} ){1,4}?"
                     r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Place|Way)\b")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick
    automaton = ahocorasick.Automaton()
    for anchor in ("@", "+", ":", "://", "-----BEGIN ", *"0123456789"):
        automaton.add_word(anchor, (anchor if not anchor.isdigit() else "digit", len(anchor)))
    for start in KEY_STARTS:
        automaton.add_word(start, ("key", len(start)))
    for kind, cues in CUES.items():
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def _iban_end(text: str, start: int) -> int | None:
    """Where the valid international bank account number at ``start`` ends."""
    length, found, at = int(IBAN_LENGTHS.get(text[start:start + 2], 0)), "", start
    while len(found) < length:
        if text[at:at + 1] == " " and text[at - 1] != " ":
            at += 1
        if not "0" <= text[at:at + 1] <= "9" and not "A" <= text[at:at + 1] <= "Z":
            return None
        found, at = found + text[at], at + 1
    if not length or text[at:at + 1].isalnum():
        return None
    return at if int("".join(str(int(c, 36)) for c in found[4:] + found[:4])) % 97 == 1 else None


def _is_ipv6(text: str) -> bool:
    """Whether this is an IPv6 address of three groups or more."""
    try:
        return len(text) > 6 and len(list(filter(None, text.split(":")))) > 2 and bool(IPv6Address(text))
    except AddressValueError:
        return False


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item, by kind and start, in code points."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next item of a kind may start

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans[kind].append((start, end))

    def number_at(at: int) -> None:
        """Kinds that begin with, or two letters before, the first digit of a number."""
        before = text[at - 1:at]
        if at > 1 and "A" <= before <= "Z" and at - 2 >= free["iban"] and not text[at - 3:at - 2].isalnum():
            if end := _iban_end(text, at - 2):
                take("iban", at - 2, end, True)
        if before.isalnum() or before in ("-", ".", "+", "_", "/") and before:
            return
        if found := SSN.match(text, at):
            take("ssn", at, found.end(), True)
        if at >= max(free["tel"], free["phone"]) and (found := TEL.match(text, at)):
            if (before == "(") == (text[at + 3] == ")"):
                take("tel", at - (before == "("), found.end(), True)
        if at >= free["address"] and (found := ADDRESS.match(text, at)):
            take("address", at, found.end(), True)

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if not at or not "0" <= text[at - 1] <= "9":
                number_at(at)
            if at >= free["ip"]:
                if found := IP.match(text, at):
                    take("ip", at, found.end(), all(int(part[-4:]) <= 255 and len(part.lstrip("0")) < 4
                                                    for part in found[0].split(".")))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"] and (found := CARD.match(text, at)):
                digits = _only_digits(found[0])
                take("card", at, found.end(), 13 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at)):
                take("email", start, found.end(), True)
        elif anchor == "+":
            if at >= free["phone"] and (found := PHONE.match(text, at)):
                take("phone", at, found.end(), 9 <= len(_only_digits(found[0])) <= 15)
        elif anchor == "://":
            if found := LOGIN.match(text, at):
                take("login", found.start(1), found.end(1), True)
        elif anchor == ":":
            if at >= free["ipv6"]:
                start, end = at, at + 1
                while start > free["ipv6"] and at - start < 5 and text[start - 1] in HEX_OR_COLON:
                    start -= 1
                while end < len(text) and text[end] in HEX_OR_COLON:
                    end += 1
                whole = not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum()
                take("ipv6", start, end, whole and end - start < 40 and _is_ipv6(text[start:end]))
        elif anchor == "-----BEGIN ":
            if found := PRIVATE_KEY.match(text, at):
                take("private_key", at, found.end(), True)
        elif at and text[at - 1].isalnum() and anchor != "secret":
            continue  # within a word
        elif anchor == "key":
            if at >= free["key"] and (found := KEY.match(text, at)):
                take("key", at, found.end(), True)
        elif at >= free[anchor]:
            if anchor == "secret" and (found := SECRET.match(text, last + 1)):
                take("secret", found.start(1), found.end(1), any(c.isdigit() for c in found[1]))
            elif anchor == "tel" and (found := CUED_TEL.match(text, last + 1)):
                take("tel", found.start(1), found.end(1), 7 <= len(_only_digits(found[1])) <= 15)
            elif anchor == "account" and (found := ACCOUNT.match(text, last + 1)):
                take("account", found.start(1), found.end(1), True)
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document, one row per input row.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (SHA-256 of
    the ``kind:start:end`` of those four kinds, comma-joined) and spans (the
    same of all kinds, as text).  Null texts count as empty and have no spans;
    null and repeated ids are kept; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_personal_data(text or "") for text in batch.column("text").to_pylist()]
            listed = [[f"{kind}:{start}:{end}" for kind, start, end in items] for items in found]
            base = [",".join(s for s, item in zip(names, items) if item[0] in BASE_KINDS)
                    for names, items in zip(listed, found)]
            counts = {f"n_{kind}": pa.array([sum(i[0] == kind for i in items) for items in found], pa.int64())
                      for kind in BASE_KINDS}
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), **counts,
                "base_sha256": pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                "spans": pa.array([",".join(names) for names in listed], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
