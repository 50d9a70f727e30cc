"""Plain-Python versions of the intake rules, row by row, for checking the Spark jobs."""

import datetime as dt
import hashlib
import re

import pandas as pd


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def canonical(cs):
    if cs is None:
        return None
    cs = cs.lower()
    if cs in ("windows-1252", "cp1252"):
        return "cp1252"
    if cs in ("utf-8", "utf8"):
        return "utf-8"
    return None


def layout_info(row):
    names, offs = row["column_names"], row["offsets"]
    if names is None or offs is None or len(names) == 0 or len(names) != len(offs):
        return None
    widths = []
    for o in offs:
        t = None if o is None else o.strip(" ")
        if t is None or not re.fullmatch(r"[0-9]+", t) or int(t) <= 0 or int(t) > 2**31 - 1:
            return None
        widths.append(int(t))
    flag = row["include_header"]
    return {
        "names": list(names),
        "widths": widths,
        "charset": canonical(row["fixed_width_encoding"]),
        "header": flag is not None and flag.lower() == "true",
        "personal": list(row["personal_columns"]) if row["personal_columns"] is not None else [],
    }


def decode(raw, charset):
    try:
        return bytes(raw).decode(charset)
    except UnicodeDecodeError:
        return None


def slice_fields(text, widths):
    out, pos = [], 0
    for w in widths:
        out.append(text[pos:pos + w].strip())
        pos += w
    return out


def quote(v):
    v = "" if v is None else v
    if any(c in v for c in ',"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def csv_record(fields):
    if len(fields) == 1 and (fields[0] or "") == "":
        return '""'
    return ",".join(quote(f) for f in fields)


def converted_rows(folder):
    """fixed_width_to_csv rows: {(file_id, line_no): (is_header, fields, csv_record)}."""
    files = load(folder, "landed_files")
    layouts = {r["layout_id"]: layout_info(r) for _, r in load(folder, "layouts").iterrows()}
    lines = load(folder, "fw_lines").drop_duplicates(["file_id", "line_no"])
    by_file = {k: g for k, g in lines.groupby("file_id")}
    out = {}
    for _, f in files[files.file_format == "fixed_width"].iterrows():
        lay = layouts.get(f["layout_id"]) if pd.notna(f["layout_id"]) else None
        if lay is None or lay["charset"] is None:
            continue
        g = by_file.get(f["file_id"])
        if g is None:
            continue
        texts = [(r.line_no, decode(r.raw, lay["charset"])) for r in g.itertuples()]
        if any(t is None for _, t in texts):
            continue
        for ln, t in texts:
            fields = slice_fields(t, lay["widths"])
            out[(f["file_id"], ln)] = (lay["header"] and ln == 1, fields, csv_record(fields))
    return out


def salvaged_rows(folder):
    """{(file_id, line_no): (layout_id, is_header, fields, csv_record)} of files that conversion rejects."""
    files = load(folder, "landed_files")
    converted = {fid for fid, _ in converted_rows(folder)}
    usable = {}
    for _, r in load(folder, "layouts").iterrows():
        lay = layout_info(r)
        if lay is not None and lay["charset"] is None and (r["fixed_width_encoding"] or "").lower() == "cp037":
            lay["charset"] = "cp037"
        if lay is not None and lay["charset"] is not None:
            usable[r["layout_id"]] = lay
    lines = load(folder, "fw_lines").drop_duplicates(["file_id", "line_no"])
    by_file = {k: g for k, g in lines.groupby("file_id")}
    out = {}
    for _, f in files[files.file_format == "fixed_width"].iterrows():
        g = by_file.get(f["file_id"])
        if g is None or f["file_id"] in converted:
            continue
        lid = f["layout_id"]
        if lid not in usable:
            first = [bytes(r.raw) for r in g.itertuples() if r.line_no == 1]
            same = []
            for k, lay in usable.items():
                head = "".join(n.ljust(w) for n, w in zip(lay["names"], lay["widths"])).rstrip(" ")
                text = decode(first[0], lay["charset"]) if first and lay["header"] else None
                if text is not None and text.rstrip(" ") == head:
                    same.append(k)
            if not same:
                continue
            lid = min(same)
        lay = usable[lid]
        for r in g.itertuples():
            text = decode(r.raw, lay["charset"])
            if text is not None:
                fields = slice_fields(text, lay["widths"])
                out[(f["file_id"], r.line_no)] = (lid, lay["header"] and r.line_no == 1, fields, csv_record(fields))
    return out


def split_csv(line):
    """Field values of a people CSV line (None for an empty unquoted field) and the unclosed flag."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                c = line[j]
                if c in '"\\' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                    continue
                if c == '"':
                    closed = True
                    j += 1
                    break
                buf.append(c)
                j += 1
            if not closed:
                fields.append("".join(buf))
                return fields, True
            k = line.find(",", j)
            fields.append("".join(buf) + (line[j:] if k < 0 else line[j:k]))
            if k < 0:
                return fields, False
            i = k + 1
        else:
            k = line.find(",", i)
            v = line[i:] if k < 0 else line[i:k]
            fields.append(v if v != "" else None)
            if k < 0:
                return fields, False
            i = k + 1


def people_records(folder):
    """person_csv_scan rows as dicts, plus received_at and business_date of the file."""
    files = load(folder, "landed_files")
    csv_files = files[files.file_format == "csv"].set_index("file_id")
    lines = load(folder, "person_lines")
    lines = lines[lines.file_id.isin(csv_files.index)]
    headers = {r.file_id: r.line.split(",") for r in lines[lines.line_no == 1].itertuples()}
    recs = []
    for r in lines[lines.line_no > 1].itertuples():
        vals, _ = split_csv(r.line)
        head = headers.get(r.file_id, [])
        d = {"file_id": r.file_id, "line_no": r.line_no}
        for c in ("person_id", "first_name", "last_name", "address", "email", "phone", "birth_date",
                  "region_code", "signup_ts", "balance", "status", "updated_at", "consent_flag"):
            d[c] = vals[head.index(c)] if c in head and head.index(c) < len(vals) else None
        d["received_at"] = csv_files.loc[r.file_id, "received_at"]
        recs.append(d)
    return recs


def sha(v):
    return None if v is None else hashlib.sha256(v.encode("utf-8")).hexdigest()


def parse_updated(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def current_people(folder, as_of=None):
    best = {}
    for d in people_records(folder):
        if as_of is not None and d["received_at"] > as_of:
            continue
        pid = d["person_id"]
        if pid is None or not re.fullmatch(r"[0-9]+", pid):
            continue
        ts = parse_updated(d["updated_at"])
        if ts is None:
            continue
        key = (ts, d["received_at"], d["file_id"], d["line_no"])
        p = int(pid)
        if p not in best or key > best[p][0]:
            best[p] = (key, d)
    out = {}
    for p, (key, d) in best.items():
        out[p] = (
            sha(d["first_name"]), sha(d["last_name"]), sha(d["address"]), d["email"], d["phone"],
            d["birth_date"], d["region_code"], d["status"], key[0], d["file_id"],
        )
    return out


def valid_records(folder, need_updated=True):
    out = []
    for d in people_records(folder):
        pid = d["person_id"]
        if pid is None or not re.fullmatch(r"[0-9]+", pid):
            continue
        ts = parse_updated(d["updated_at"])
        if need_updated and ts is None:
            continue
        out.append(dict(d, pid=int(pid), ts=ts))
    return out


def late_updates(folder):
    recs = valid_records(folder)
    files = load(folder, "landed_files").set_index("file_id")
    out = set()
    for d in recs:
        key = (d["received_at"], d["file_id"])
        earlier = [e["ts"] for e in recs if e["pid"] == d["pid"] and (e["received_at"], e["file_id"]) < key]
        if earlier and d["ts"] < max(earlier):
            out.add((d["file_id"], d["line_no"], d["pid"], d["ts"], max(earlier)))
    return out


CURRENT = ("first_name", "last_name", "address", "email", "phone", "birth_date", "region_code", "status")


def delivery_diff(folder):
    files = load(folder, "landed_files")
    csv_files = files[files.file_format == "csv"].copy()
    csv_files["source"] = csv_files.source_system.str.strip().str.lower()
    per_file = {}
    for d in valid_records(folder):
        k = (d["ts"], d["line_no"])
        cur = per_file.setdefault(d["file_id"], {})
        if d["pid"] not in cur or k > cur[d["pid"]][0]:
            cur[d["pid"]] = (k, tuple(d[c] for c in CURRENT))
    out = set()
    for _, g in csv_files.groupby("source"):
        order = g.sort_values(["received_at", "file_id"]).file_id.tolist()
        for prev, cur in zip(order, order[1:]):
            a = {p: v[1] for p, v in per_file.get(cur, {}).items()}
            b = {p: v[1] for p, v in per_file.get(prev, {}).items()}
            for p in a.keys() - b.keys():
                out.add((cur, p, "added"))
            for p in b.keys() - a.keys():
                out.add((cur, p, "removed"))
            for p in a.keys() & b.keys():
                if a[p] != b[p]:
                    out.add((cur, p, "changed"))
    return out


def link_components(folder):
    recs = valid_records(folder, need_updated=False)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in recs:
        parent.setdefault(d["pid"], d["pid"])
    by_email = {}
    for d in recs:
        if d["email"] is not None:
            by_email.setdefault(d["email"].strip(" ").lower(), []).append(d["pid"])
    for ids in by_email.values():
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    members = {}
    for p, c in comp.items():
        members.setdefault(c, []).append(p)
    return {p: (min(members[c]), len(members[c])) for p, c in comp.items()}


def malformed_lines(folder):
    files = load(folder, "landed_files")
    ids = set(files[files.file_format == "csv"].file_id)
    lines = load(folder, "person_lines")
    lines = lines[lines.file_id.isin(ids)]
    heads = {r.file_id: len(r.line.split(",")) for r in lines[lines.line_no == 1].itertuples()}
    out = set()
    for r in lines[lines.line_no > 1].itertuples():
        vals, unclosed = split_csv(r.line)
        h = heads.get(r.file_id, 0)
        reason = "unclosed_quote" if unclosed else "too_few" if len(vals) < h else "too_many" if len(vals) > h else None
        if reason:
            out.add((r.file_id, r.line_no, reason, len(vals), h))
    return out


PEOPLE = ("person_id", "first_name", "last_name", "address", "email", "phone", "birth_date",
          "region_code", "signup_ts", "balance", "status", "updated_at", "consent_flag")


def leaks(folder):
    out = set()
    for d in people_records(folder):
        for part in ("first_name", "last_name"):
            name = (d[part] or "").strip()
            if len(name) < 3:
                continue
            for c in PEOPLE:
                if c in ("first_name", "last_name", "address"):
                    continue
                if d[c] is not None and name.lower() in d[c].lower():
                    out.add((d["file_id"], d["line_no"], c, part))
    return out


ROSTER = (("member_id", 9, "person_id"), ("first_name", 15, "first_name"), ("last_name", 20, "last_name"),
          ("address", 30, "address"), ("region", 4, "region_code"), ("joined", 10, "signup_ts"))


def roster_lines(folder):
    out = {}
    for d in people_records(folder):
        vals = []
        for name, w, src in ROSTER:
            v = d[src] or ""
            vals.append(v[:10] if name == "joined" else v)
        if any(("\r" in v or "\n" in v) for v in vals):
            out[(d["file_id"], d["line_no"])] = ("newline", None)
        elif any(len(v) > w for v, (_, w, _) in zip(vals, ROSTER)):
            out[(d["file_id"], d["line_no"])] = ("overflow", None)
        else:
            out[(d["file_id"], d["line_no"])] = (None, "".join(v.ljust(w) for v, (_, w, _) in zip(vals, ROSTER)))
    return out


def column_profile(folder):
    files = load(folder, "landed_files")
    ids = set(files[files.file_format == "csv"].file_id)
    lines = load(folder, "person_lines")
    lines = lines[lines.file_id.isin(ids)]
    heads = {r.file_id: r.line.split(",") for r in lines[lines.line_no == 1].itertuples()}
    stats = {}
    for r in lines[lines.line_no > 1].itertuples():
        vals, _ = split_csv(r.line)
        for i, c in enumerate(heads.get(r.file_id, [])):
            v = vals[i] if i < len(vals) else None
            s = stats.setdefault(c, [0, 0, set(), None])
            s[0] += 1
            if v is not None:
                s[1] += 1
                s[2].add(v)
                s[3] = len(v) if s[3] is None else max(s[3], len(v))
    return {c: (s[0], s[1], len(s[2]), s[3]) for c, s in stats.items()}


def anonymized_fixed_width(folder):
    files = load(folder, "landed_files").set_index("file_id")
    layouts = {r["layout_id"]: layout_info(r) for _, r in load(folder, "layouts").iterrows()}
    out = {}
    for (fid, ln), (is_header, fields, _) in converted_rows(folder).items():
        lay = layouts[files.loc[fid, "layout_id"]]
        if not is_header:
            fields = [sha(v) if n in lay["personal"] and v != "" else v for v, n in zip(fields, lay["names"])]
        out[(fid, ln)] = (is_header, fields, csv_record(fields))
    return out


def scanned_values(folder):
    files = load(folder, "landed_files").set_index("file_id")
    layouts = {r["layout_id"]: layout_info(r) for _, r in load(folder, "layouts").iterrows()}
    for (fid, ln), (is_header, fields, _) in converted_rows(folder).items():
        if is_header:
            continue
        lid = files.loc[fid, "layout_id"]
        lay = layouts[lid]
        for i, (v, n) in enumerate(zip(fields, lay["names"])):
            yield lid, i + 1, n, v


def top_values(folder, k=10):
    counts = {}
    for lid, no, _, v in scanned_values(folder):
        if v != "":
            counts.setdefault((lid, no), {}).setdefault(v, 0)
            counts[(lid, no)][v] += 1
    out = set()
    for key, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for rank, (v, n) in enumerate(ranked, 1):
            out.add((key[0], key[1], rank, v, n))
    return out


def distinct_counts(folder):
    sets = {}
    for lid, no, _, v in scanned_values(folder):
        if v != "":
            sets.setdefault((lid, no), set()).add(v)
    return {k: len(v) for k, v in sets.items()}


def reversal_audit(folder):
    names = {v for _, _, n, v in scanned_values(folder) if n in ("first_name", "last_name") and v != ""}
    known = {sha(v) for v in names}
    recs = people_records(folder)
    out = {}
    for col in ("first_name", "last_name"):
        digests = {sha(d[col]) for d in recs if d[col] is not None}
        rev = len(digests & known)
        out[col] = (len(digests), rev, rev / len(digests) if digests else None)
    return out


def quasi_groups(folder, k=5):
    groups = {}
    for p, row in current_people(folder).items():
        bd, region = row[5], row[6]
        year = None
        if bd is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", bd):
            try:
                dt.date.fromisoformat(bd)
                year = int(bd[:4])
            except ValueError:
                year = None
        groups[(year, region)] = groups.get((year, region), 0) + 1
    return {(y, r, n) for (y, r), n in groups.items() if n < k}


def header_drift(folder):
    files = load(folder, "landed_files")
    csv_files = files[files.file_format == "csv"].copy()
    csv_files["source"] = csv_files.source_system.str.strip().str.lower()
    lines = load(folder, "person_lines")
    heads = {r.file_id: r.line.split(",") for r in lines[lines.line_no == 1].itertuples()}
    out = {}
    for _, g in csv_files.groupby("source"):
        g = g.sort_values(["received_at", "file_id"])
        ref = heads.get(g.file_id.iloc[0], [])
        for fid in g.file_id:
            cols = heads.get(fid, [])
            added = [c for c in cols if c not in ref]
            missing = [c for c in ref if c not in cols]
            out[fid] = (cols, added, missing, bool(added or missing))
    return out


def persons_per_source_month(folder):
    files = load(folder, "landed_files").set_index("file_id")
    out = {}
    for d in valid_records(folder, need_updated=False):
        f = files.loc[d["file_id"]]
        key = (f.source_system.strip().lower(), f.business_date.replace(day=1))
        s = out.setdefault(key, [0, set()])
        s[0] += 1
        s[1].add(d["pid"])
    return {k: (v[0], len(v[1])) for k, v in out.items()}


def cross_format_pairs(folder):
    files = load(folder, "landed_files").set_index("file_id")
    layouts = load(folder, "layouts").set_index("layout_id")
    payroll = set(layouts[layouts.layout_name == "payroll_v2"].index)
    info = {lid: layout_info(r) for lid, r in layouts.iterrows()}
    fw = set()
    for (fid, ln), (is_header, fields, _) in converted_rows(folder).items():
        lid = files.loc[fid, "layout_id"]
        if is_header or lid not in payroll:
            continue
        names = info[lid]["names"]
        f, l = fields[names.index("first_name")], fields[names.index("last_name")]
        if f != "" and l != "":
            fw.add((sha(f), sha(l)))
    csv = {(sha(d["first_name"]), sha(d["last_name"])) for d in people_records(folder)
           if d["first_name"] is not None and d["last_name"] is not None}
    return (len(fw), len(csv), len(fw & csv))
