"""Landed CSV parsing checked against a plain character-by-character parser."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from tillroll.schemas import LANDING_FILE, LANDING_LINE

INT32 = (-(2**31), 2**31 - 1)


def _typed_int(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"-?[0-9]+", v):
        return False, None
    n = int(v)
    return INT32[0] <= n <= INT32[1], n


def _typed_price(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return False, None
    d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return abs(d) < Decimal("100000000"), d


def brute_force_file(lines: list[str]):
    """Parse one file; return (rows, first_bad_line or None)."""
    text = "\n".join(lines)
    pos, line, n = 0, 1, len(text)
    records = []  # (start_line, fields or None)
    while pos < n or (pos == n and text.endswith("\n") is False and not records and n == 0):
        start_line = line
        fields = []
        while True:  # one field
            buf, quoted = [], False
            while pos < n and text[pos] not in ",\n":
                if text[pos] != '"':
                    at_end = text[pos] == "\r" and (pos + 1 == n or text[pos + 1] == "\n")
                    buf += [] if at_end else [text[pos]]
                    pos += 1
                    continue
                quoted, pos = True, pos + 1
                while text[pos : pos + 1] != '"' or text[pos + 1 : pos + 2] == '"':
                    if pos >= n:
                        return _finish(records, (start_line, None))
                    line += text[pos] == "\n"
                    buf.append(text[pos])
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
            fields.append("".join(buf) if buf or quoted else None)
            if pos < n and text[pos] == ",":
                pos += 1
                continue
            break
        records.append((start_line, fields))
        if pos < n and text[pos] == "\n":
            pos += 1
            line += 1
            if pos == n:
                records.append((line, [None]))  # an empty last line is a record of one empty field
    return _finish(records, None)


def _finish(records, open_record):
    if open_record is not None:
        records.append(open_record)
    rows, first_bad = [], None
    for i, (start, fields) in enumerate(records):
        if i == 0:  # header
            if fields is None and open_record is not None and start == open_record[0]:
                first_bad = start
                break
            continue
        if fields is None or len(fields) != 8:
            first_bad = start
            break
        inv, code, desc, qty, date, price, cust, country = fields
        ok_q, q = _typed_int(qty)
        ok_c, c = _typed_int(cust)
        ok_p, p = _typed_price(price)
        widths = all(v is None or len(v) <= w for v, w in ((inv, 20), (code, 20), (country, 100)))
        if not (ok_q and ok_c and ok_p and widths):
            first_bad = start
            break
        rows.append((inv, code, desc, q, date, p, c, country))
    return (rows if first_bad is None else []), first_bad


def brute_force(lines_by_file: dict[int, list[str]], names: dict[int, str]):
    rows, rejects = [], []
    for fid in sorted(names):
        file_rows, bad = brute_force_file(lines_by_file.get(fid, []))
        rows += [(fid,) + r for r in file_rows]
        if bad is not None:
            rejects.append((fid, names[fid], bad))
    return rows, rejects


HEADER = "invoiceno,stockcode,description,quantity,invoicedate,unitprice,customerid,country"

# Invented files for the test; each holds one case of the landing format.
FILES = {
    1: [HEADER, '1,A,"x, y",1,1/1/11,1.5,7,UK', '2,B,"say ""hi""",2,1/1/11,2.005,,'],
    2: [HEADER + "\r", '3,C," pad ",1,1/1/11,1,1, UK \r', '4,D,"two', 'lines",1,1/1/11,1,1,UK\r'],
    3: ["a,b,c,d,e,f,g,h"],
    4: [HEADER, '5,E,"",1,1/1/11,1,1,""', "6,F,x,1,1/1/11,1,1"],
    15: [HEADER, '18,S,"",1,1/1/11,1,1,""'],
    5: [HEADER, "7,G,x,abc,1/1/11,1,1,UK"],
    6: [HEADER, '8,H,x,1,1/1/11,"1,5",1,UK'],
    7: [HEADER, "9,I,x,1,1/1/11,1,17850.0,UK"],
    8: [HEADER, "123456789012345678901,J,x,1,1/1/11,1,1,UK"],
    9: [HEADER, '10,K,"never closed,1,1/1/11,1,1,UK', "11,L,x,1,1/1/11,1,1,UK"],
    10: [HEADER, "12,M,back\\slash £,1,1/1/11,99999999.99,-2147483648,UK"],
    11: [HEADER, "13,N,x,1,1/1/11,99999999.995,1,UK"],
    12: [HEADER, "14,O,x,1,1/1/11,1,1,UK,extra"],
    13: [HEADER, "15,P,x, 6 ,1/1/11,1,1,UK"],
    16: [HEADER, '19,T,5" PIPE" RED,1,1/1/11,1,1,UK', '20,U, "A, B" ,1,1/1/11,1,1,U"K" ', '21,V,"""x"" ""y""",1,1/1/11,1,1,UK'],
    17: [HEADER, '22,W,x,"",1/1/11,1,1,UK'],
    18: [HEADER, '23,X,x,1,1/1/11,"",1,UK'],
    19: [HEADER, '24,Y,x,"1"2,1/1/11,-"1.5","7",UK'],
    14: [HEADER, '16,Q,"a', "", 'b",1,1/1/11,1,1,UK', "17,R,x,1,1/1/11,1,1,UK"],
}


def _rows_for(files):
    lines = []
    for fid, content in files.items():
        for i, text in enumerate(content, start=1):
            lines.append((fid, i, bytearray(text.encode("latin-1"))))
    names = [(fid, f"landing/f{fid}.csv", None) for fid in files]
    return lines, names


# Random files built from fields that need quoting; the content is made up for the test.
_field_text = st.text(alphabet=list('ab ,"\n\r£') + ["1", "-", "."], max_size=6)


def _csv_field(value: str | None) -> str:
    if value is None:
        return ""
    if any(ch in value for ch in ',"\n\r') or value == "":
        return " " * (len(value) % 3) + '"' + value.replace('"', '""') + '"' + "x" * (len(value) % 2)
    return value


@st.composite
def _landed_file(draw):
    records = []
    for _ in range(draw(st.integers(min_value=0, max_value=6))):
        width = draw(st.sampled_from([8, 8, 8, 7, 9]))
        fields = []
        for i in range(width):
            if i in (3, 6):
                fields.append(draw(st.sampled_from(["", "12", "-3", "x", "2147483648", '""', '1"2"'])))
            elif i == 5:
                fields.append(draw(st.sampled_from(["", "1.5", "2.005", "1,5", "-0.01"])))
            else:
                fields.append(_csv_field(draw(st.one_of(st.none(), _field_text))))
        records.append(",".join(fields))
    crlf = draw(st.booleans())
    body = "\n".join([HEADER] + records)
    if crlf:
        body = body.replace("\n", "\r\n")
    return body.split("\n")


@pytest.mark.parametrize("job", ["bronze_refresh", "bronze_reject_reasons", "bronze_ingest_incremental"])
def test_stored_loads_leave_no_block_tables(spark, data_root, job):
    from pathlib import Path

    from tillroll import runs
    from tillroll.session import shared_folder

    def block_tables():
        root = Path(shared_folder(spark).removeprefix("file:")) / "tillroll"
        return {*root.glob("csv-blocks/*"), *root.glob("streams/bronze/*/out/_blocks/*")}

    before = block_tables()
    assert getattr(runs, job)(spark, f"{data_root}/sf0.001").count() >= 0
    assert block_tables() == before
