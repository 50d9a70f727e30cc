"""Equal texts, shared beginnings and sources, against brute-force versions over small made-up tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from flatspark.llm import exact_owners, prefix_tree, source_divergence

sha = lambda s: hashlib.sha256(s.encode()).hexdigest()


def test_radix_trie_keeps_every_string():
    draw = random.Random(1)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 12))) for _ in range(2000)]
    trie, spilled = exact_owners.RadixTrie(), Counter()
    for n, text in enumerate(texts):
        node = trie.node(text)
        node.value = (node.value or 0) + 1
        if n % 500 == 499:
            size = trie.size
            for found, times in trie.spill(size // 2):
                spilled[found] += times
            assert trie.size <= size // 2
    for found, times in trie.spill():
        spilled[found] += times
    assert spilled == Counter(texts) and trie.size == 0


def test_exact_groups(spark):
    draw = random.Random(2)
    pool = ["", " ", "Ä", "ä", "one", "One", "ONE ", "x" * 100_000, "x" * 100_000 + "y", "é\u0000"]
    rows = [(i, draw.choice([None, *pool])) for i in range(300)] + [(None, "one"), (None, "only here"), (7, "one"), (299, "Ä")]
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[low(t)].append(i)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    for memory in (1 << 27, 50):  # held whole, and spilled all the time
        for largest, best in ((True, max), (False, min)):
            got = exact_owners.exact_groups(docs.repartition(7), largest, memory).collect()
            assert Counter((r.doc_id, r.text_sha256) for r in got) == Counter((i, sha(low(t))) for i, t in rows)
            of = {sha(t): (best([i for i in ids if i is not None], default=None), len(ids)) for t, ids in groups.items()}
            assert all((r.keep_id, r.group_size) == of[r.text_sha256] for r in got)
            kept = [r for r in got if r.kept]
            assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_owners.exact_groups(docs.limit(0)).collect() == []


def tree_by_hand(conversations):
    """All nodes of ``{id: [(role, text), ...]}`` as the operator describes them."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = lambda node: [n for n in members if n[: len(node)] == node]
    child = lambda node: [n for n in below(node) if len(n) == len(node) + 1]
    out = set()
    for node, ids in members.items():
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below(node) if n)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not child(n) for n in below(node))
        out.add((min(ids), len(node), parent, len(ids), len(child(node)), leaves, saved, sha(",".join(map(str, ends)))))
    return out


def test_prefix_tree(spark):
    draw = random.Random(3)
    conversations = {}
    for c in range(120):
        turns = list(conversations[draw.randrange(c)]) if c and draw.random() < 0.7 else []
        turns = turns[: draw.randint(0, len(turns))]
        conversations[c] = turns + [(draw.choice(["user", ""]), draw.choice(["yes no", "", "a b c"])) for _ in range(draw.randint(0, 7))]
    rows = [(c, n or None, r or None, t or None) for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    expected = tree_by_hand(conversations)
    for block in (1, 4):
        got = prefix_tree.prefix_tree(turns.withColumn("path", F.lit(1)), ids, block).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert prefix_tree.prefix_tree(turns.limit(0)).collect() == []


def test_turns_that_repeat_stay(spark):
    rows = [(1, 0, "user", "hi")] * 3 + [(1, 0, "user", "a"), (2, 5, "user", "a")]
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted(r.depth for r in got) == [0, 1, 2, 3, 4]
    assert {r.depth: r.n_convs for r in got} == {0: 2, 1: 2, 2: 1, 3: 1, 4: 1}


def audit_by_hand(rows, least, ranks):
    terms, holders, counts = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), Counter(), defaultdict(Counter)
    for lang, source, text in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        holders.update({(lang or "", t) for t in found})
    out = []
    for lang in {k[0] for k in counts}:
        kept = [t for (of, t), n in holders.items() if of == lang and n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // q
        share, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s, p in share.items():
            parts = {"pair": [(sum(f(p[t], other[t]) for t in kept), o) for o, other in share.items() if o != s]}
            parts["term"] = [(f(p[t], q[t]), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in parts.items():
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, v, n) for n, (v, item) in enumerate(items, 1) if part == "pair" or n <= ranks]
    return out


def test_source_audit(spark):
    draw = random.Random(4)
    pool = [f"{a}{b}" for a in "abcdeéßÉ中" for b in ("x", "Y", "z", "ü", "")]
    rows = []
    for _ in range(200):
        lang, source = draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", "s3", None])
        n = int(draw.paretovariate(0.6)) % 60
        rows.append((lang, source, draw.choice([" ", "1", ".\n"]).join(draw.choice(pool[: draw.randint(1, 45)]) for _ in range(n)) or None))
    rows += [("fr", "s1", "seul"), ("fr", "s9", None)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1))
    for ranks in (200, 7):
        got = [tuple(r) for r in source_divergence.audit_sources(docs, ranks=ranks).collect()]
        assert sorted(got) == sorted(audit_by_hand(rows, 3, ranks))
    assert source_divergence.audit_sources(docs.limit(0)).collect() == []
