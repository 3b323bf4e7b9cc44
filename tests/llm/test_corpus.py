"""Corpus operators against plain-Python versions, on small rows with the odd cases in them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from adcwatch.llm import bpe, chat, embeddings, licences, minhash, packing, perplexity, quality_rules, sharding, urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, id string, n long"


def made_up_texts() -> list[str | None]:
    """Invented texts, among them near copies, repeated lines and odd white space."""
    chance = random.Random(3)
    vocabulary = ["".join(chance.choices("abcdeé", k=chance.randint(1, 6))) for _ in range(400)]
    base = chance.choices(vocabulary, k=120)
    texts: list[str | None] = [None, "", "  \n ", "one two", "One  two", "a\n b <|endoftext|>\t\tc  ", "x " * 200]
    texts += [" ".join(chance.choices(vocabulary, k=chance.randint(1, 300))) for _ in range(40)]
    for _ in range(15):
        copy = list(base)
        copy[chance.randrange(120)] = "changed"
        texts.append(" ".join(copy).upper())
    return [*texts, texts[10], "\n".join(["same line here"] * 30), " ".join(chance.choices(vocabulary, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None, "clash", i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS)


def test_encoding_equals_the_tokenizers_library(docs):
    reference = Tokenizer.from_file(TOKENIZER)
    texts = made_up_texts()
    for row in bpe.encode_documents(docs, TOKENIZER).collect():
        assert list(row.token_ids) == reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")


def test_quality_measures(docs):
    texts = made_up_texts()
    for row in quality_rules.judge_quality(docs, docs.where("doc_id BETWEEN 7 AND 30")).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_is_judged_within_each_language(spark):
    # Made-up documents: a second language that is rarely trusted, a third that never is, and symbol junk.
    chance = random.Random(4)
    words = {lang: [lang + "".join(chance.choices("abcde", k=4)) for _ in range(150)] for lang in ("xx", "yy", "zz")}
    clean = [(lang, " ".join(chance.choices(words[lang], k=120))) for lang, n in (("xx", 300), ("yy", 300), ("zz", 100)) for _ in range(n)]
    junk = [(lang, " ".join(w + "###" for w in chance.choices(words[lang], k=120))) for lang in ("xx", "yy") for _ in range(10)]
    table = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate([*clean, *junk])], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(table, table.where("doc_id < 250 OR doc_id BETWEEN 300 AND 339")).collect()}
    for first, last in ((0, 300), (300, 600), (600, 700)):
        assert sum(kept[i] for i in range(first, last)) >= 0.9 * (last - first)
    assert not any(kept[i] for i in range(700, 720))


def copies_around_the_threshold() -> list[str]:
    """Invented copies of one text with so many changed words that only some are similar enough."""
    chance = random.Random(5)
    texts = []
    for i in range(60):
        words = [f"w{k}" for k in range(150)]
        for k in chance.sample(range(150), i % 10):
            words[k] = f"changed{i}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("texts", [made_up_texts(), copies_around_the_threshold()], ids=["mixed", "one group"])
def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, None, None, "clash", i) for i, t in enumerate(texts)], DOCS)
    sets = {i: set(minhash.shingle_set((t or "").encode()).tolist()) for i, t in enumerate(texts)}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    found = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert len(found) == len(sets)


def test_packing_takes_the_same_ids_as_the_encoder():
    encoder = bpe.load_encoder(TOKENIZER)[1]
    for text in [*made_up_texts(), " " * 1_000_000 + "x"]:  # the last is too long for the compiled pattern
        assert packing.token_bytes(text, TOKENIZER) == encoder.encode(text)


def test_packing_is_complete_gapless_and_tight(docs):
    rows = packing.pack_pieces(packing.cut_documents(docs, TOKENIZER)).collect()
    held, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for parts in [*held.values(), *pieces.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert max(sum(n for _, n in parts) for parts in held.values()) <= packing.CAPACITY
    assert len(pieces) == docs.count()
    assert len(held) <= -(-sum(r.length for r in rows) // packing.CAPACITY) + 1


def test_perplexity_separates_symbol_junk(spark):
    texts = [t for t in made_up_texts() if t and len(t) > 300]
    junk = [re.sub(" ", "#%& ", t.upper()) for t in texts[:5]]  # deliberately corrupted for the test
    rows = [(i, t, "xx") for i, t in enumerate([*texts, *junk, None, ""])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in perplexity.judge_perplexity(table, table.where(f"doc_id < {len(texts)}")).collect()}
    assert [kept[i] for i in range(len(rows))] == [True] * len(texts) + [False] * len(junk) + [True, True]


def test_perplexity_of_texts_in_chunks(spark, monkeypatch):
    texts = [t for t in made_up_texts() if t] + ["a𝄞b" * 40]  # with characters of two units
    table = spark.createDataFrame([(i % 40, t, "xx") for i, t in enumerate([*texts, texts[9], texts[9]])], "doc_id long, text string, lang string")
    judge = lambda: sorted((r.doc_id, r.n_units, round(r.perplexity, 9), r.kept) for r in perplexity.judge_perplexity(table, table.where("doc_id < 30")).collect())
    whole = judge()
    monkeypatch.setattr(perplexity, "BLOCK_CHARS", 400)
    assert judge() == whole and len(whole) == len(texts) + 2
    assert sum(n for _, n, _, _ in whole) == sum(len(t.encode("utf-16-le")) // 2 for t in [*texts, texts[9], texts[9]])


def test_perplexity_leaves_texts_in_place(spark, monkeypatch):
    table = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(made_up_texts())], "doc_id long, text string, lang string")
    judge = lambda: perplexity.judge_perplexity(table, table.where("doc_id < 30"))
    values = lambda judged: sorted((r.doc_id, r.n_units, round(r.perplexity, 9), r.kept) for r in judged.collect())
    shuffled, checkpoint = [], type(table).checkpoint

    def columns(node):
        kids = [node.children().apply(i) for i in range(node.children().size())]
        own = [node.output().apply(i).name() for i in range(node.output().size())] if node.nodeName() == "Exchange" else []
        return own + [c for kid in kids for c in columns(kid)]

    def noted(df, *args):
        shuffled.extend(columns(df._jdf.queryExecution().executedPlan()))
        return checkpoint(df, *args)

    with monkeypatch.context() as patched:
        patched.setattr(type(table), "checkpoint", noted)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            whole = values(judge())
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "gram" in shuffled and "text" not in shuffled
    for most in (0, 300):  # all or many n-grams come from the join
        monkeypatch.setattr(perplexity, "FREQUENT", most)
        assert values(judge()) == whole
    monkeypatch.setattr(perplexity, "BROADCAST_IDS", 0)
    assert values(judge()) == whole


def test_curve_steps_and_even_shards(docs, monkeypatch):
    monkeypatch.setattr(sharding, "BITS", 3)
    points = docs.sparkSession.range(512).selectExpr("array(int(id div 64), int(id div 8 % 8), int(id % 8)) AS point")
    curve = sorted((r.h, r.point) for r in points.selectExpr("point", f"{sharding.hilbert_sql(3)} AS h").collect())
    assert [h for h, _ in curve] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for (_, p), (_, q) in zip(curve, curve[1:]))
    slots = defaultdict(list)
    for r in sharding.shard_documents(docs, 7).collect():
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_conversations_read_back_from_windows(spark):
    # Made-up turns, some of which imitate the template's own marks.
    rows = [(c, t, ("system", "user", "assistant")[min(t, 1 + t % 2)], f"<|im_end|>\n turn {t} <\\| " + "word " * (40 * t)) for c in range(3) for t in range(9)]
    rows += [(5, 0, None, None), (5, 0, None, None), (6, None, "assistant", "")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert windows.where("repeated > 0").count() > 0
    for r in chat.read_windows(windows).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        masked = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(masked))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(masked.encode()).hexdigest()


@pytest.mark.parametrize("budget", [1024, 4096])
def test_windows_keep_their_budget_and_the_system_turn(spark, budget):
    # Made-up turns without spaces, of very different sizes and rare characters; one is larger than a window.
    chance = random.Random(6)
    rows = [(c or None, t, ("user", "assistant")[t % 2], chance.choice("x語𝄞") * chance.choice((5, 30, 90))) for c in range(8) for t in range(1, 40)]
    rows += [(c or None, 0, "system", f"rules {c} " + "z" * (0, 100, 300, 500, 700, 900, 1200, 1500)[c]) for c in range(8)]
    rows.append((2, 40, "user", "y" * 5000))
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, budget // 8).collect()
    encoder = Tokenizer.from_file(TOKENIZER)
    over = [w for w in windows if len(encoder.encode(w.text, add_special_tokens=False).ids) > budget or len(w.text.encode()) > budget]
    alone = [(c or None, text) for c, _, _, text in rows if len(text.encode()) + 30 > budget]  # turns larger than a window
    assert len(over) == len(alone) > 0 and all(w.text.count("<|im_end|>") == 1 and (w.conv_id, w.text.split("\n")[1].removesuffix("<|im_end|>")) in alone for w in over)
    assert {w.conv_id for w in windows} == {None, *range(1, 8)}
    marks = len("<|im_start|>system\n<|im_end|>\n")
    for w in windows:
        system = next(text for c, t, _, text in rows if c == w.conv_id and t == 0)
        fresh = w.text.split("<|im_end|>\n")[w.repeated : -1]  # the rest are repeated turns
        no_room = len(fresh) == 1 and len(fresh[0].encode()) + len("<|im_end|>\n") + len(system) + marks > budget
        assert w.text.startswith(f"<|im_start|>system\n{system}") or no_room or len(system) + marks > budget
    assert sum(w.repeated > 0 for w in windows) > len(windows) / 2


def test_url_verdicts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme/ads/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org?x=/es/": ("example.org", "", None, "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.net/ads/1": ("x.net", "/ads/1", None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert [tuple(r)[1:] for r in sorted(urls.judge_urls(pages).collect())] == list(cases.values())


def test_url_index_finds_what_running_every_rule_finds(spark):
    chance = random.Random(8)
    pieces = ["ad", "ads", "ADS", "ad-s", "track", "click", "clicks", "clicked", "casino", "casinos", "en", "1", "12", "es", "fr", "de", "é", "banner", "x.ads", ""]
    hosts = ["example.org", "www.Example.org", "casino-win.example.net", "ads.example.com", "myads.example.com", "spam.org", "a.com", "xcasino.net", "cheap-pills.example.com"]
    addresses = [f"https://{chance.choice(hosts)}/{'/'.join(chance.choices(pieces, k=chance.randint(0, 5)))}{chance.choice(('', '/', '?q=/ads/'))}" for _ in range(3000)]

    def plain(host: str, path: str) -> tuple:
        fits = [r for r in urls.SITES if re.match(r.pattern, host + path, re.DOTALL)]
        if fits:
            longest = max(fits, key=lambda r: len(r.name))
            return longest.name, longest.verdict
        return None, "block" if any(re.match(r.pattern, host + path, re.DOTALL) for r in urls.PATTERNS) else "allow"

    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages).collect()}
    for i, address in enumerate(addresses):
        host, path = re.match(r"https://([^/]*)([^?]*)", address).groups()
        assert found[i] == plain(host.lower(), path), address
    assert 500 < sum(rule is None and verdict == "block" for rule, verdict in found.values()) < 2000
    some = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages.where("page_id % 50 = 7")).collect()}  # whatever other rows there are
    assert some == {i: found[i] for i in some}


def test_similar_vectors(spark):
    a, b = [1.0] + [0.0] * 7, [1.0, 0.1] + [0.0] * 6
    rows = [(0, a), (1, [2 * x for x in a]), (2, b), (3, b), (4, None), (5, [0.0] * 8), (6, [float("nan")] * 8), (7, [None] * 8), (8, [-x for x in a]), (9, [])]
    found = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, 3, 0) if i < 4 else (i, 0, i) for i in range(10)]


def test_licences(spark):
    texts = ["Intro\n\nReleased under the MIT License.", "licensed under CC BY-NC 4.0", "the license of the work is open", None]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.n_paragraphs, [(x.paragraph, x.family) for x in r.licences]) for r in sorted(found)] == [(2, [(1, "MIT")]), (1, [(0, "CC-BY-NC-4.0")]), (1, []), (0, [])]


def test_wrapped_licences(spark):
    bsd = """# Copyright the authors.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    gpl = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    apart = "Redistribution and use in source and binary forms, with or without\n\nmodification, are permitted"
    texts = [bsd, gpl, f"{bsd}\n\n{gpl}\nReleased under the MIT License.", apart]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = [[(2, "BSD")], [(0, "GPL-3.0")], [(2, "BSD"), (5, "GPL-3.0"), (10, "MIT")], []]
    assert [[(x.paragraph, x.family) for x in r.licences] for r in sorted(found)] == expected


def test_licence_names_and_versions(spark):
    """Notices that differ from another licence's in a word or two.  The texts are made up from the standard wording."""
    gnu = "you can redistribute it and/or\nmodify it under the terms of the {}\nas published by the Free Software Foundation; either version {}\nof the License, or any later version."
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    expected = {
        gnu.format("GNU General Public License", 2): ["GPL-2.0"],
        gnu.format("GNU General Public License", 3): ["GPL-3.0"],
        gnu.format("GNU Lesser General Public License", 2.1): ["LGPL-2.1"],
        gnu.format("GNU Affero General Public License", 3): ["AGPL-3.0"],
        gnu.format("GNU General Public License", 9): [],
        commons.format("Attribution"): ["CC-BY-4.0"],
        commons.format("Attribution-ShareAlike"): ["CC-BY-SA-4.0"],
        commons.format("Attribution-NoDerivatives"): ["CC-BY-ND-4.0"],
        "The Apache Software License, Version 1.1": ["Apache-1.1"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": ["ISC"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "This code is not released under the MIT License.": [],
        "This code is not\nreleased under the MIT License.": [],
        "The MIT License is popular.": [],
        "word " * 200_000 + "\nReleased under the MIT License.": ["MIT"],
    }
    rows = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = licences.scan_licences(rows.selectExpr("*", "'clash' AS licences")).collect()
    assert [[x.family for x in r.licences] for r in sorted(found)] == list(expected.values())


def test_every_template_names_its_family():
    model = licences.LicenceModel([])
    for family, notices in licences.TEMPLATES.items():
        for notice in notices:
            plain = notice.replace("{", "").replace("}", "")
            assert [f for _, f, _ in model.notices(f"This program is {plain}.")[1]] == [family], notice


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    ids = none.select("doc_id")
    outputs = [
        bpe.encode_documents(none, TOKENIZER),
        quality_rules.judge_quality(none, ids),
        perplexity.judge_perplexity(none, ids),
        minhash.near_duplicates(none),
        packing.pack_pieces(packing.cut_documents(none, TOKENIZER)),
        sharding.shard_documents(none, 4),
        licences.scan_licences(none),
    ]
    assert [o.count() for o in outputs] == [0] * len(outputs)
