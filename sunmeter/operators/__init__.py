"""DataFrame operators over decoded workbooks and long readings."""
