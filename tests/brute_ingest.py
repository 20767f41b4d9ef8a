"""Plain-Python statement of the import rules, used as a test oracle.

It walks files in upload order and rows in row order, keeping a set of seen
email keys, the way a single-process importer would.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
LOOSE = re.compile(r"^[^@\s]+@[^@\s]+\.[^@\s]+$")
STRICT = re.compile(r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}$")


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def file_format(name):
    return name.rsplit(".", 1)[-1].lower()


def accepted(f):
    return file_format(f["original_filename"]) in ("csv", "xlsx", "xls")


def names(headers):
    base = [f"Unnamed: {i}" if h is None or h == "" else h for i, h in enumerate(headers)]
    out = []
    for i, h in enumerate(base):
        k = base[:i].count(h)
        out.append(f"{h}.{k}" if k else h)
    return out


def basic_field(h):
    k = h.strip().lower()
    if "email" in k:
        return "email"
    if "name" in k:
        return "name"
    if "phone" in k or "mobile" in k:
        return "phone"
    if "college" in k or "organization" in k or "company" in k:
        return "college"
    return "extra"


def strict_field(h):
    k = h.strip().lower().replace(" ", "_")
    if "mail" in k:
        return "email"
    if "name" in k:
        return "name"
    if any(w in k for w in ("phone", "mob", "contact", "number")):
        return "phone"
    if any(w in k for w in ("college", "institution", "institute", "university", "campus", "school", "org")):
        return "college"
    return "extra"


def layout(headers, profile):
    ns = names(headers)
    raw = [basic_field(h) if profile == "basic" else strict_field(h) for h in ns]
    pos, extras = {}, []
    for i, f in enumerate(raw):
        if f != "extra" and f not in pos:
            pos[f] = i
        elif f == "extra" or profile == "strict":
            extras.append(i)
    return ns, raw, pos, extras


def raw_cell(cells, i):
    if i is None or i >= len(cells):
        return None
    c = cells[i]
    return None if c is None or c in MISSING else c


def clean(cells, i):
    c = raw_cell(cells, i)
    if c is None:
        return None
    s = c.strip()
    return None if s in ("nan", "None") else s


def extra_fields(cells, ns, extras, tags):
    out = {}
    if tags:
        out["tags"] = tags
    for i in extras:
        v = clean(cells, i)
        if v:
            out[ns[i].strip()] = v
    return out


def ordered_files(data_dir):
    files = [f for f in load(data_dir, "uploaded_files") if accepted(f)]
    return sorted(files, key=lambda f: (f["uploaded_at"], f["file_id"]))


def rows_by_file(data_dir):
    out = {}
    for r in load(data_dir, "upload_rows"):
        out.setdefault(r["file_id"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["row_no"])
    return out


def import_basic(data_dir):
    """Returns ({file_id: (total, valid, invalid, duplicate)}, [new contact dicts])."""
    seen = {c["email"].strip().lower() for c in load(data_dir, "contacts") if c["is_valid"]}
    by_file = rows_by_file(data_dir)
    stats, new = {}, []
    for f in ordered_files(data_dir):
        ns, raw, pos, extras = layout(f["headers"], "basic")
        total = valid = invalid = dup = 0
        for r in by_file.get(f["file_id"], []):
            total += 1
            email = clean(r["cells"], pos.get("email")) if "email" in pos else None
            if not email or not LOOSE.match(email):
                invalid += 1
                continue
            key = email.lower()
            if key in seen:
                dup += 1
                continue
            seen.add(key)
            valid += 1
            new.append(
                {
                    "file_id": f["file_id"],
                    "row_no": r["row_no"],
                    "email": email,
                    "name": clean(r["cells"], pos.get("name")) or "",
                    "phone": clean(r["cells"], pos.get("phone")) or None,
                    "college": clean(r["cells"], pos.get("college")) or None,
                    "extra_fields": extra_fields(r["cells"], ns, extras, f["tags"]),
                }
            )
        stats[f["file_id"]] = (total, valid, invalid, dup)
    return stats, new


def phone_norm(p):
    if p is None or p.strip() == "" or p.strip().lower() == "nan":
        return None, False
    s = p.strip()
    for ch in "+- ()":
        s = s.replace(ch, "")
    s = s.split(".", 1)[0]
    if s and all("0" <= ch <= "9" for ch in s):
        return s[-10:], False
    return None, True


def validate(data_dir):
    """{(file_id, row_no): (email, phone_norm, valid, reasons)} for the strict checks."""
    by_file = rows_by_file(data_dir)
    out = {}
    for f in ordered_files(data_dir):
        ns, raw, pos, extras = layout(f["headers"], "strict")
        seen = set()
        for r in by_file.get(f["file_id"], []):
            reasons = []
            email = clean(r["cells"], pos.get("email")) if "email" in pos else None
            if "email" not in pos:
                reasons.append("No email column found")
            elif not email or not STRICT.match(email):
                reasons.append("Invalid email format")
            key = email.lower() if email else None
            if key:
                if key in seen:
                    reasons.append("Duplicate email")
                seen.add(key)
            if "name" in pos:
                n = clean(r["cells"], pos["name"])
                if n is None or n.strip() == "" or n.strip().lower() == "nan":
                    reasons.append("Name is empty or missing")
            pn, bad = phone_norm(clean(r["cells"], pos.get("phone")) if "phone" in pos else None)
            if bad:
                reasons.append("Invalid phone number")
            out[(f["file_id"], r["row_no"])] = (email or "", pn, not reasons, "; ".join(reasons))
    return out


def as_json_map(text):
    return json.loads(text) if text else {}
