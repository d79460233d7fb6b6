"""Straightforward Python versions of the binary scans, used as independent checks."""

from __future__ import annotations

import calendar
import datetime as dt
import io
import re
import struct
import zipfile

import pyarrow.parquet as pq

DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def header(content: bytes):
    if len(content) < 12:
        return None
    count = struct.unpack_from("<I", content, 4)[0]
    hl, rl = struct.unpack_from("<HH", content, 8)
    return count, hl, rl


def records(content: bytes):
    h = header(content)
    if h is None:
        return []
    count, hl, rl = h
    out = []
    for n in range(count):
        start = hl + n * rl
        if rl == 0 or start + rl > len(content):
            break
        out.append(content[start : start + rl])
    return out


def signed(text: str):
    t = text.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def base36(c: str):
    return DIGITS.index(c.lower()) if len(c) == 1 and c.isascii() and c.isalnum() else None


def name_date(name: str, path: str):
    y = re.search(r"year=([0-9]{4})", path)
    m, d = base36(name[5:6]), base36(name[6:7])
    if not y or m is None or d is None:
        return None
    year = int(y.group(1))
    if not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(year, m)[1]:
        return None
    return dt.date(year, m, d)


def taken(folder: str):
    tre = {t["treasury"]: t for t in table(folder, "treasuries")}
    out = []
    for f in table(folder, "statement_files"):
        n = f["file_name"]
        if len(n) < 10 or n[8] != ".":
            continue
        t = tre.get(n[9:])
        cons = bool(t and t["consolidated"])
        sel = n[4] == "0" and ((n[2] == "0" or (n[2] == "1" and n[3] == "0")) if cons else n[3] == "1")
        date = name_date(n, f["path"])
        if sel and t is not None and date is not None:
            out.append((f, date, t))
    return out


def postings(folder: str) -> list[tuple]:
    rows = []
    for f, date, t in taken(folder):
        b = f["file_name"][2]
        for k, r in enumerate(records(f["content"])):
            amount = signed(r[24:41].decode("latin-1"))
            if amount is None:
                continue
            txt = r.decode("latin-1")
            rows.append(
                (f["file_id"], k, date, t["treasury"], t["district"], int(b) if b.isdigit() else None,
                 txt[12:13], txt[16:20], txt[20:22], txt[22:24], amount, txt[0:1] == "*")
            )
    return rows


def archive_records(folder: str):
    """(archive_id, date, member, record_no, amount) and the set of readable archive ids."""
    out, readable = [], {}
    for a in table(folder, "contribution_archives"):
        y = re.search(r"year=([0-9]{4})", a["path"])
        md = re.search(r"day=([0-9]{4})", a["path"])
        try:
            date = dt.date(int(y.group(1)), int(md.group(1)[:2]), int(md.group(1)[2:]))
        except Exception:
            date = None
        try:
            z = zipfile.ZipFile(io.BytesIO(a["content"]))
            members = [(i.filename, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            readable[a["archive_id"]] = (date, False)
            continue
        readable[a["archive_id"]] = (date, True)
        for name, data in members:
            if len(data) < 12:
                continue
            n = struct.unpack_from("<I", data, 4)[0]
            rl = struct.unpack_from("<H", data, 10)[0]
            for k in range(n):
                off = 226 + k * rl + 63
                if off + 16 > len(data):
                    break
                out.append((a["archive_id"], date, name, k, signed(data[off : off + 16].decode("latin-1"))))
    return out, readable


def fields(content: bytes):
    h = header(content)
    if h is None:
        return []
    hl = h[1]
    limit = min(hl, len(content))
    out = []
    k = 0
    while 32 + 32 * (k + 1) <= limit:
        block = content[32 + 32 * k : 64 + 32 * k]
        if block[0] == 0x0D:
            break
        name = block[:11].split(b"\0", 1)[0].decode("latin-1")
        out.append((k + 1, name, chr(block[11]), block[16]))
        k += 1
    return out


def quarantine(folder: str):
    tre = {t["treasury"]: t for t in table(folder, "treasuries")}
    found = set()
    for f in table(folder, "statement_files"):
        n, c = f["file_name"], f["content"]
        if len(n) < 10 or n[8] != ".":
            continue
        t = tre.get(n[9:])
        cons = bool(t and t["consolidated"])
        if not (n[4] == "0" and ((n[2] == "0" or (n[2] == "1" and n[3] == "0")) if cons else n[3] == "1")):
            continue
        h = header(c)
        ok = len(c) >= 32 and h is not None and 33 <= h[1] <= len(c)
        recs = records(c) if ok else []
        reasons = []
        if t is None:
            reasons.append("unknown_treasury")
        if name_date(n, f["path"]) is None:
            reasons.append("invalid_date")
        if not ok:
            reasons.append("bad_header")
        if h is not None and len(recs) < h[0]:
            reasons.append("truncated")
        for r in reasons:
            found.add((f["file_id"], -1, n, r))
        if all(r == "truncated" for r in reasons):
            for k, rec in enumerate(records(c)):
                text = rec[24:41].decode("latin-1").strip(" ")
                if text == "":
                    found.add((f["file_id"], k, n, "blank_amount"))
                elif signed(text) is None:
                    found.add((f["file_id"], k, n, "bad_amount"))
    return found
