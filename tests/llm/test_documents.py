"""Operators on documents against brute force, exact round trips and held-out texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pandas as pd
import xxhash
from tokenizers import Tokenizer

from pregame.llm import decontamination, language, licenses, mixing, simhash, tokens
from pregame.llm.classes import smallest_reachable

WORDS = [f"w{i}" for i in range(400)]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _print(text):
    words = (text or "").encode().lower().split()  # A-Z only
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd_documents):
    rng = random.Random(1)
    texts = [_prose(rng, 300) for _ in range(40)]
    for i in range(30):
        words = texts[i % 10].split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    rows = list(enumerate(texts + texts[:5], 100))
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    rows = [(r.doc_id, _print(r.text)) for r in documents.collect() if r.doc_id is not None]
    component = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= 4 and component[j] < component[i]:
                    component[i], changed = component[j], True
    found = simhash.near_duplicates(documents).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.print % (1 << 64), r.component_id) for r in found} == {(i, p, component[i]) for i, p in rows}
    assert len(found) == len(rows) and len(set(component.values())) < len(set(i for i, _ in rows)) - 20


def test_crowded_bands_lose_no_link(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(20) for _ in range(300)]  # all share the bands of the upper bits
    rows = [(p, i) for i, p in enumerate(dict.fromkeys(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "print long, node long"), tile_rows=50)
    found = {r.node: r.smallest for r in smallest_reachable(links).collect()}
    whole = simhash.classes(np.array([p for p, _ in rows], np.uint64), 4)
    first = {c: min(np.flatnonzero(whole == c).tolist()) for c in set(whole.tolist())}
    assert all(found.get(i, i) == first[c] for i, c in enumerate(whole.tolist()))


def test_chains_of_links_end_at_the_smallest(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.smallest for r in smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_language_of_held_out_texts(spark, odd_documents):
    rng = random.Random(3)
    # Made-up languages that differ in their syllables.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "lo"], "cc": ["è", "eau", "mi", "ou"]}
    rows = []
    for i in range(300):
        name = rng.choice(list(syllables))
        rows.append((i, " ".join("".join(rng.choices(syllables[name], k=3)) for _ in range(40)), name))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 200"), per_language=30)
    names, scores = model.predict([t for _, t, _ in rows[200:]])
    assert np.mean(names == [n for _, _, n in rows[200:]]) > 0.97 and 0 <= scores.min() <= scores.max() <= 1
    found = odd_documents.select("text", language.predicted(model, odd_documents["text"]).alias("p")).collect()
    assert all((r.p.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert language.train(table.limit(0)).predict(["text"])[0].tolist() == ["und"]


def test_long_texts_are_read_to_their_end(monkeypatch):
    monkeypatch.setattr(language, "SPAN", 64)
    texts = ["lo mi ka " * 50 + "zebra", "x"]
    short = language.fit(texts, ["a", "b"])
    found, _ = short.presence(texts)
    monkeypatch.setattr(language, "SPAN", 1 << 20)
    assert (found == short.presence(texts)[0]).all()


def test_mix_meets_its_targets_and_repeats(spark, odd_documents):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 5, 50, 400]), rng.choice("aaab") if i % 9 else None) for i in range(2000)]
    rows += [(5000 + i, "w w", "tiny") for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Small groups force several levels.
    first, second = ({r.doc_id: r for r in mixing.mix(t, group_rows=16).collect()} for t in (table, table.repartition(5)))
    assert first == second and len(first) == len(rows)
    for source in ("a", "b", None, "tiny"):
        own = [first[i] for i, _, s in rows if s == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(5, 0.01 * own[0].target)
        assert max(r.copies for r in own) <= 3 and own[0].target <= 3 * own[0].source_size
    assert first[5000].target == 18
    assert abs(sum({r.source_size: r.target for r in first.values()}.values()) - sum(r.size for r in first.values())) < 1e-3
    assert mixing.mix(odd_documents).count() == odd_documents.count() and mixing.mix(table.limit(0)).count() == 0


def test_small_shares_meet_their_target_too():
    rng = np.random.default_rng(10)
    for share in (0.5, 0.01, 0.002):
        size = rng.integers(1, 500, 4000)
        for last in (False, True):
            rows = pd.DataFrame({"doc_id": np.arange(4000), "size": size, "words": size * share, "last": last})
            words = mixing._round(rows)["words"]
            left = (words > 0) & (words < size[np.lexsort((np.arange(4000), -size))])
            assert left.sum() <= (0 if last else 1) and abs(words.sum() - size.sum() * share) <= 500 * last + 1e-3


def test_token_shards_round_trip(spark, odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    # Made-up texts with the tokenizer's control strings in either case.
    controls = [(50, "<|ENDOFTEXT|> x"), (51, "a <|endoftext|>b\n"), (52, "<|StartOfText|>")]
    odd_documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(controls, "doc_id long, text string"))
    shards = tokens.write_shards(odd_documents, path, end_id=2, shard_tokens=50)
    rows = sorted((r.doc_id, r.text or "") for r in odd_documents.collect() if r.doc_id is not None)
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokens.read_digests(shards).collect())) == expected


def test_any_span_of_a_shard_decodes():
    rng = np.random.default_rng(5)
    documents = [rng.integers(0, 6, n).astype(np.int32) for n in (400, 1, 0, 900, 30)]
    data = tokens.pack([4, 5, 6, 7, 8], documents, first_rule=6, least=5)
    shard, ids = tokens.Shard(data), np.concatenate(documents)
    assert len(shard.pairs) > 10 and len(shard.symbols) < 0.6 * len(ids)
    assert all((shard.document(i) == d).all() for i, d in enumerate(documents))
    for start, stop in rng.integers(0, len(ids), (200, 2)).tolist():
        assert (shard.ids(start, stop) == ids[start:stop]).all()


def test_repeated_passages_become_few_symbols():
    rng = np.random.default_rng(9)
    passage = rng.integers(0, 70_000, 256).astype(np.int32)
    documents = [np.concatenate([passage, rng.integers(0, 70_000, 3).astype(np.int32)]) for _ in range(40)]
    for first_rule in (70_000, 1 << 16, 50_000):
        own = [d % first_rule for d in documents]
        shard = tokens.Shard(tokens.pack(list(range(40)), own, first_rule))
        assert len(shard.symbols) <= 40 * 6 and all((shard.document(i) == d).all() for i, d in enumerate(own))


def test_contained_items_equal_exact_search(spark, odd_documents, monkeypatch):
    rng = random.Random(6)
    items = [(i, _prose(rng, rng.choice([3, 6, 20, 60]))) for i in range(30)] + [(30, None), (31, ""), (32, "word"), (None, "word")]
    texts = []
    for i in range(60):
        words = items[i % 30][1].split()
        if i % 4 == 1:
            words[len(words) // 2] = "other"
        texts.append((100 + i, f"{_prose(rng, 200)}. {' '.join(words).upper()}! {_prose(rng, 50)}" if i % 4 else items[i % 30][1]))
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    table = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()

    def shingles(text, n):
        return {tuple(words(text)[i : i + n]) for i in range(len(words(text)) - n + 1)}

    expected = {
        (d.doc_id, i)
        for d in documents.collect()
        for i, text in items
        if None not in (d.doc_id, i) and (n := min(5, len(words(text)))) and len((own := shingles(text, n)) & shingles(d.text, n)) >= 0.8 * len(own)
    }
    found = decontamination.contained_items(documents, table)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(expected) and len(expected) > 30
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents, table).collect()} == expected


def test_license_notices(spark, odd_documents):
    # Made-up documents around usual notices.
    text = "Some prose.\nReleased under the MIT License.\nMore. This is licensed under the\nApache License, Version 2.0. A license to drive."
    assert [n.license for n in licenses.notices_in(text)] == ["MIT", "Apache-2.0"]
    assert licenses.notices_in("Licensed under the Apache License, Version 3.0") == []
    assert [n.license for n in licenses.notices_in("Licensed under CC BY-NC 4.0.")] == ["CC-BY-NC-4.0"]
    near = licenses.notices_in("This work is licensed under the terms of the GNU General Public License, version 3.")
    assert near[0].license == "GPL-3.0" and near[0].differences
    for name, wording in licenses.NOTICES:
        assert name in {n.license for n in licenses.notices_in(f"Before it. {wording}. After it.")}, wording
    assert licenses.licensed(odd_documents).count() == 0


def test_licenses_of_one_family_are_told_apart():
    # Made-up documents around usual notices.
    terms = "under the terms of the GNU {} General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    for text, name in (
        ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        (f"You can redistribute it {terms.format('Lesser')}", "LGPL-3.0-or-later"),
        (f"You can redistribute it {terms.format('Affero')}", "AGPL-3.0-or-later"),
        (f"You can redistribute it {terms.replace(' {}', '')}", "GPL-3.0-or-later"),
        ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
        ("This is not licensed under the MIT License.", None),
    ):
        assert [n.license for n in licenses.notices_in(text)] == ([name] if name else []), text
    text = dict(licenses.TEXTS)["BSD-3-Clause"].replace(" ", " " * 90)
    assert [(n.license, n.n_chars) for n in licenses.notices_in(f"{text}. {text}")] == [("BSD-3-Clause", len(text))] * 2


def test_whole_license_texts_and_spdx_lines(spark):
    # Made-up documents around usual notices.
    for name, text in licenses.TEXTS:
        before = f"{name} License\n\nCopyright (c) 2020, Some One\n\n"
        found = licenses.notices_in(f"{before}{text.upper()}.\n\nThe next part.")
        assert [(n.license, n.start, n.n_chars) for n in found] == [(name, len(before), len(text))]
    numbered = dict(licenses.TEXTS)["BSD-3-Clause"].replace("redistributions", "\n * 1. redistributions").replace("neither", "\n * 3. neither")
    named = {
        "SPDX-License-Identifier: MIT": "MIT",
        "# SPDX-License-Identifier: Apache-2.0 OR EPL-2.0\nimport os": "Apache-2.0 OR EPL-2.0",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Licensed under the GNU General Public License v3.": "GPL-3.0",
        numbered: "BSD-3-Clause",
    }
    rows = spark.createDataFrame(list(enumerate(named)), "doc_id long, text string")
    assert [r.license for r in licenses.licensed(rows).orderBy("doc_id").collect()] == list(named.values())
    assert licenses.notices_in("Licensed under the MIT umbrella, with a license to use the Apache License 2.") == []
