"""Guest identity clusters against a union-find over the same rows."""

from __future__ import annotations

import unicodedata

import pytest

from lodgeline.plans import identities
from tests.conftest import duck_rows, table_root


def fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s.lower()) if not unicodedata.combining(c))


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for name, email, phone in rows:
        if name is None:
            continue
        node = (fold(name), fold(email))
        parent.setdefault(node, node)
        attrs = []
        if node[1] is not None and node[1].strip(" ") != "":
            attrs.append("e:" + node[1].strip(" "))
        digits = "".join(ch for ch in (phone or "") if "0" <= ch <= "9")
        if len(digits) >= 7:
            attrs.append("p:" + digits)
        for a in attrs:
            if a in owners:
                parent[find(node)] = find(owners[a])
            else:
                owners[a] = node
    clusters = {}
    for node in parent:
        clusters.setdefault(find(node), []).append(node)
    out = {}
    for members in clusters.values():
        key = min((n + "|" + (e or "")).encode() for n, e in members).decode()
        for m in members:
            out[m] = (key, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, folder):
    root = table_root(folder)
    rows = duck_rows(root, "SELECT name, email, phone_number FROM booking_extract")
    expected = brute_force(rows)
    got = {(r.name_key, r.email_key): (r.cluster_key, r.cluster_size)
           for r in identities.link_guest_identities(spark, root).collect()}
    assert got == expected


def test_chains_close(spark, tmp_path):
    # Made-up guests: A shares an email with B, B a phone with C; D stands alone.
    rows = [("src", 2, "Ann Lee", "a@x.test", "555-000-1111"), ("src", 3, "Ann  Lee", "a@x.test", "1"),
            ("src", 4, "Bo Ng", "b@x.test", "555-000-1111"), ("src", 5, "Cy Roy", "c@x.test", "555 000 1111"),
            ("src", 6, "Dee Kim", None, None), ("src", 7, "Eve Park", " ", "12")]
    from lodgeline.sources.tables import EXTRACT_SCHEMA
    full = [tuple({"src_file": f, "src_line": n, "name": nm, "email": em, "phone_number": ph}.get(c.name)
                  for c in EXTRACT_SCHEMA.fields) for f, n, nm, em, ph in rows]
    spark.createDataFrame(full, EXTRACT_SCHEMA).write.parquet(str(tmp_path / "booking_extract.parquet"))
    got = {(r.name_key, r.email_key): (r.cluster_key, r.cluster_size)
           for r in identities.link_guest_identities(spark, str(tmp_path)).collect()}
    assert got[("cy roy", "c@x.test")] == ("ann  lee|a@x.test", 4)
    assert got[("dee kim", None)] == ("dee kim|", 1)
    assert got[("eve park", " ")] == ("eve park| ", 1)
