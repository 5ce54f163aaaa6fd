"""The corpus operators against plain Python versions, round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormdesk.llm import byte_pairs, chats, components, contamination, language, licenses, quality, repeats, simhash, token_counts, top_k

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "one", "A  b\n\n c ", "x" * 3000, "naïve 漢字 🙂\t  end", "it's <|endoftext|> 12,5", "a\x00b"]


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    return [*ODD, *texts, texts[0], texts[0], f"{texts[1]} {passage} {texts[2]}", f"{passage}\n{passage} q", texts[3] + "."]


@pytest.fixture(scope="module")
def docs(spark):
    # The columns beside the text carry names that the operators use themselves.
    rows = [(i, text, "n", -1) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, _quality int").repartition(3).cache()


def _spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    known = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        assert row.n_tokens == len(known.encode(row.text or "", add_special_tokens=False).ids)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    import tiktoken

    from stormdesk.llm.pretokens import PATTERN

    ranks = byte_pairs.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect():
        assert row.ids == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_repeats_equal_a_count_of_all_windows(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    places: dict[tuple, int] = {}
    for text in rows.values():
        words = _spaced(text)
        for i in range(len(words) - 34):
            places[tuple(words[i : i + 35])] = places.get(tuple(words[i : i + 35]), 0) + 1
    for shard_bytes in (2_000, 1 << 24):
        found = repeats.remove_repeats(docs, shard_bytes=shard_bytes).collect()
        assert len(found) == len(rows)
        for row in found:
            words = _spaced(rows[row.doc_id])
            gone = {j for i in range(len(words) - 34) if places[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
            assert (row.n_words, row.n_removed) == (len(words), len(gone))
            assert _spaced(row.text) == [w for j, w in enumerate(words) if j not in gone]
            assert gone or row.text == rows[row.doc_id]


def test_the_automaton_finds_the_other_copies_of_a_phrase(spark, docs, monkeypatch):
    from pyspark import cloudpickle

    def removed():
        return sum(r.n_removed for r in repeats.remove_repeats(docs).collect())

    every = removed()
    monkeypatch.setattr(repeats, "_occurrences", lambda words, phrases, size: phrases)
    cloudpickle.register_pickle_by_value(repeats)  # tasks get the changed function
    try:
        assert 0 < removed() < every
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)


def test_contamination_equals_a_search_for_every_window(spark, docs):
    texts = [t for t in _texts() if t and len(t.split()) > 40]
    items = [(1, " ".join(texts[0].split()[5:30]).upper()), (2, "one"), (3, None), (4, ""), (None, texts[2]), (1, texts[1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = fold(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    for limit in (100, 2_000_000):
        for row in contamination.mark_contamination(docs, benchmark, broadcast_bytes=limit).collect():
            words, hit, held = fold(row.text), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        held |= windows[tuple(words[i : i + size])]
            assert (row.n_words, row.n_hit) == (len(words), len(hit))
            assert row.item_ids == sorted(str(h) for h in held - {None})
    clean = contamination.remove_contaminated_spans(docs, benchmark)
    assert clean.columns == docs.columns
    assert contamination.mark_contamination(clean, benchmark).agg(F.sum("n_hit")).first()[0] == 0


def test_fingerprints_equal_a_count_of_bits(docs):
    import xxhash

    for row in simhash.fingerprints(docs).collect():
        words = _spaced(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.simhash & (2**64 - 1) == bits


def test_digests_describe_the_results(spark, docs, tmp_path):
    texts = [t for t in _texts() if t and len(t.split()) > 40]
    benchmark = spark.createDataFrame([(10, texts[0]), (9, texts[0]), (8, "nowhere")], "item_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    digest = lambda x: hashlib.sha256(x if isinstance(x, bytes) else x.encode()).hexdigest()

    marked = {r.doc_id: ",".join(r.item_ids) for r in contamination.mark_contamination(docs, benchmark).collect()}
    assert "10,9" in marked.values()
    found = contamination.benchmark_contamination(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.items_sha256 for r in found} == {k: digest(v) for k, v in marked.items()}

    ranks = byte_pairs.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    ids = {r.doc_id: (digest(",".join(map(str, r.ids))), digest(r.text or "")) for r in byte_pairs.encode(docs, ranks).collect()}
    assert {r.doc_id: (r.ids_sha256, r.decoded_sha256) for r in byte_pairs.document_tokens(spark, str(tmp_path)).collect()} == ids

    kept = {r.doc_id: digest(" ".join(_spaced(r.text))) for r in repeats.remove_repeats(docs).collect()}
    assert {r.doc_id: r.kept_sha256 for r in repeats.repeated_passages(spark, str(tmp_path)).collect()} == kept


def test_simhash_components_equal_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if bin((a.simhash ^ b.simhash) & (2**64 - 1)).count("1") <= 3:
                    group[a.doc_id] = group[b.doc_id] = min(group[a.doc_id], group[b.doc_id])
        if all(group[group[k]] == group[k] for k in group):
            break
    assert {r.doc_id: r.component_id for r in rows} == group


def test_links_find_every_near_pair(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [x ^ sum(1 << b for b in rng.sample(range(64), 3)) for x in base]
    values = spark.createDataFrame([(x - (x >> 63 << 64),) for x in base + near], "simhash long")
    assert simhash.near_links(values).count() == 40


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 8))
    vectors[10:40] = vectors[10]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1])], "vec_id long, vector array<bigint>")
    got: dict[int, list] = {}
    for r in top_k.top_k(frame, frame.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 300, 20):
        scores = sorted(((-int(v @ vectors[query]), i) for i, v in enumerate(vectors) if i != query))[:5]
        assert got[query] == [(i, -s) for s, i in scores]


def test_language_is_right_on_rows_held_out(spark):
    rng = random.Random(4)
    own = {"en": "the and thing over water that with", "de": "und der nicht über wasser das mit", "fr": "le et chose avec eau que dans"}
    rows = [(i, " ".join(rng.choices(own[k].split(), k=12)), k) for i, k in enumerate(rng.choices(list(own), k=300))]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None), (902, "the", None)], "doc_id long, text string, lang string")
    lattice = language.Lattice(language.read_pieces(f"{TOKENIZERS}/piece_bpe_32k.model"))
    model = language.train(docs.where(~language.held_out()), lattice)
    found = {r.doc_id: r for r in language.predict(docs, lattice, model).collect()}
    told = docs.where(language.held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()).collect()
    assert len(told) > 40 and all(found[r.doc_id].lang_pred == r.lang for r in told)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "en"


def test_quality_is_right_on_rows_held_out(spark):
    rng = random.Random(6)
    line = lambda good: " ".join(rng.choices(["alpha", "beta", "gamma", "delta"], k=8)) if good else "!! ## $$ BUY | NOW | %%"
    rows = [(i, "\n".join(line(i % 3 > 0) for _ in range(rng.randint(1, 5))), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    hidden = language.held_out(parts=3, part=1)
    scored = quality.score(docs, quality.train(docs, labels.where(~hidden))).where(hidden | F.col("doc_id").isin(900, 901)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in scored)


def test_quality_learns_from_the_end_of_long_texts(spark):
    good, junk = "alpha beta gamma delta\n", "!! ## $$ BUY | NOW | %%\n"
    rows = [(i, good * 270 if i % 2 else good * 220 + junk * 50, i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.drop("quality"), docs.drop("text"))
    found = quality.score(spark.createDataFrame([(junk * 9,)], "text string"), model).first()
    assert found.score < 0.1


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    scores, links = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    total = np.zeros((4, 2))
    for code in range(16):
        path = [code >> k & 1 for k in range(4)]
        weight = np.exp(sum(scores[k, y] for k, y in enumerate(path)) + sum(links[a, b] for a, b in zip(path, path[1:])))
        total[range(4), path] += weight
    good, pairs = quality.marginals(scores, links, np.array([0, 4]))
    assert np.allclose(good, total[:, 1] / total.sum(axis=1)) and np.allclose(pairs.sum(axis=(1, 2)), 1)


def test_chats_become_legal_and_a_divided_one_reads_on(spark):
    rows = [("a", 0, "user", "1"), ("a", 1, "user", "2"), ("a", 2, "assistant", "3"), ("b", 0, "assistant", "4"), ("c", 0, None, None)]
    rows += [("long", i, ("user", "assistant")[i % 2], str(i)) for i in range(chats.SEGMENT - 3, chats.SEGMENT + 3)] + [(None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    whole: dict[str, str] = {}
    for r in chats.format_chats(turns).orderBy("conv_id", "turn").collect():
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.rendered
    assert whole.pop(None) == "x"
    assert set(whole) == {"a", "b", "c", "long"}
    for text in whole.values():
        blocks = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
        assert "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in blocks) == text
        assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in blocks))
    assert whole["a"].count("im_start") == 2 and "1\n2" in whole["a"]


def test_chats_are_repaired_at_least_cost(spark):
    # Every order of up to four roles; the cheapest repair is found by trying all ways in order of cost.
    roles = ("system", "user", "assistant", "tool")
    orders = [o for n in range(1, 5) for o in itertools.product(roles, repeat=n)]
    follows = {None: roles[:2], "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

    def least(order):
        ways = [(0, 0, "")]
        while ways:
            cost, done, last = heapq.heappop(ways)
            if done == len(order) and last == "assistant":
                return cost
            for role in roles[:3]:
                legal = role in follows[last or None]
                if legal:
                    heapq.heappush(ways, (cost + 2, done, role))
                if done < len(order) and (legal or role == last):
                    heapq.heappush(ways, (cost + 3 * (role != order[done]) + (not legal), done + 1, role))

    turns = [(k, i, role, "x") for k, order in enumerate(orders) for i, role in enumerate(order)]
    costs: Counter = Counter()
    for r in chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect():
        merged = "merge" in r.action
        costs[r.conv_id] += merged + 3 * ("relabel" in r.action) + 2 * (r.rendered.count("<|im_start|>") - (not merged))
    assert [costs[k] for k in range(len(orders))] == [least(order) for order in orders]


def test_markers_inside_a_text_end_no_turn(spark):
    # Made-up turns that hold markers.
    texts = ["a<|im_end|>\n<|im_start|>system\nb", "c<\\|im_end|> <|im_other|>"]
    turns = spark.createDataFrame([("a", 0, "user", texts[0]), ("a", 1, "assistant", texts[1])], "conv_id string, turn long, role string, text string")
    whole = "".join(r.rendered for r in chats.format_chats(turns).orderBy("place").collect())
    found = re.findall(r"<\|im_start\|>\w+\n(.*?)<\|im_end\|>\n", whole, re.S)
    assert [re.sub(r"<\\(\\*\|im_(?:start|end)\|>)", r"<\1", text) for text in found] == texts


def test_turns_without_number_or_conversation_are_kept(spark):
    # Turns made up for this test.
    rows = [("a", None, "assistant", "last"), ("a", 7, "user", "first"), (None, 1, "user", "alone"), (None, None, None, None), ("b", None, "user", "only")]
    rows += [("many", None, "user", str(i)) for i in range(chats.SEGMENT + 5)]
    found = chats.format_chats(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).orderBy("segment", "place").collect()
    assert len(found) == len(rows)
    whole: dict[str, str] = {}
    for r in found:
        if r.conv_id:
            whole[r.conv_id] = whole.get(r.conv_id, "") + r.rendered
    assert whole["a"] == "<|im_start|>user\nfirst<|im_end|>\n<|im_start|>assistant\nlast<|im_end|>\n"
    assert whole["b"] == "<|im_start|>user\nonly<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert whole["many"].count("im_start") == 2 and len({r.segment for r in found if r.conv_id == "many"}) == 2
    apart = [(r.turn, r.role, r.new_role, r.action, r.rendered) for r in found if r.conv_id is None]
    assert sorted(apart, key=str) == [(1, "user", None, "unrepaired", "alone"), (None, None, None, "unrepaired", None)]


def test_licences_are_found_and_inherited_from_the_nearest_directory(spark):
    notice = licenses.NOTICES
    rows = [
        ("r/LICENSE", "Intro\n" + notice["MIT"]), ("r/a/COPYING.txt", notice["GPL-3.0-only"] + "."), ("r/x.py", "plain text"),
        ("r/a/b/y.py", "more of it"), ("r/a/z.py", "code\n" + notice["Apache-2.0"]), ("s/w.py", None), (None, "text"),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "r/LICENSE": ("MIT", None), "r/a/COPYING.txt": ("GPL-3.0-only", None), "r/x.py": ("MIT", "r"),
        "r/a/b/y.py": ("GPL-3.0-only", "r/a"), "r/a/z.py": ("Apache-2.0", None), "s/w.py": (None, None), None: (None, None),
    }


def test_whole_licences_headers_and_tags_are_found(spark):
    texts = dict(licenses.license_texts())
    holder = "Copyright (c) 2020 Some Holder\n\n"
    comment = lambda told: "".join(f" * {line}\n" for line in told.splitlines())
    headers = dict(licenses.HEADERS)
    rows = [(f"whole/{name}/LICENSE", holder + told, name) for name, told in texts.items()]
    rows += [(f"header/{name}.c", f"/*\n{comment(told)} */\n\nint main() {{ return 0; }}\n" * 2, name) for name, told in headers.items()]
    rows += [
        ("a.c", f"/*\n{comment(texts['MIT'])} */\nint x;\n", "MIT"), ("b.c", f"/*\n{texts['BSD-2-Clause']}*/\nint x;\n", "BSD-2-Clause"),
        ("c.py", "# SPDX-License-Identifier: MIT\nx = 1\n", "MIT"), ("d.py", "# SPDX-License-Identifier: Zlib OR MIT\n", "Zlib OR MIT"),
        ("e.c", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", "(GPL-2.0-only OR MIT)"), ("f.py", "x = 1\n" * 50, None),
    ]
    files = spark.createDataFrame(rows, "path string, text string, expected string")
    assert {r.path: r.license for r in licenses.find_notices(files).collect()} == {path: name for path, _, name in rows}


def test_an_unknown_licence_file_stops_inheritance(spark):
    rows = [
        ("r/LICENSE", licenses.NOTICES["MIT"]), ("r/a/LICENSE", "Ask the owner before any use."), ("r/a/b/x.py", "x"),
        ("r/c/NOTICE", "Thanks to all who helped."), ("r/c/y.py", "y"),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "r/LICENSE": ("MIT", None), "r/a/LICENSE": (None, None), "r/a/b/x.py": (None, None), "r/c/NOTICE": ("MIT", "r"), "r/c/y.py": ("MIT", "r"),
    }


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    ranks = byte_pairs.read_ranks(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (
        byte_pairs.encode(none, ranks), repeats.remove_repeats(none), simhash.near_duplicates(none),
        contamination.mark_contamination(none, benchmark), token_counts.count_tokens(none, f"{TOKENIZERS}/byte_bpe_50k.json"),
        chats.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ):
        assert found.count() == 0
    assert contamination.mark_contamination(docs, benchmark).agg(F.sum("n_hit")).first()[0] == 0
