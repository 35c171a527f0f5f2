"""Each operator against a brute-force version, a round trip or held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import uuid
import zlib

import numpy as np
import pytest

from paytrail.llm import (
    chat,
    decontamination,
    encoding,
    language,
    licences,
    packing,
    quality,
    simhash,
    suffixes,
    templates,
    token_files,
    warc,
)
from paytrail.llm.queries import conversation_digests

WORDS = "alpha beta gamma delta eps zeta eta theta iota kappa lam mu nu xi omi pi".split()
LONG = " ".join(f"w{i}" for i in range(3000))


@pytest.fixture
def folder(tmp_path):
    return f"file://{tmp_path}/{uuid.uuid4().hex}"


def _texts(seed: int = 1) -> list[tuple]:
    """Ids and texts with copies, shared passages, nulls, empty, odd and long ones."""
    rnd = random.Random(seed)
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 60))) for _ in range(60)]
    passage = "a passage – that many documents share, word for word, é included"
    texts += [f"{rnd.random()} {passage} {rnd.random()}" for _ in range(20)]
    texts += texts[:15] + [None, None, "", "  \n ", "x", LONG, LONG + " end", "aaaa" * 60, "aaaa" * 40]
    return list(enumerate(rnd.sample(texts, len(texts))))


def _docs(spark, rows):
    """Documents with extra columns whose names clash with those the operators use."""
    return spark.createDataFrame(
        [(i, t, "en", i % 3, "x") for i, t in rows],
        "doc_id long, text string, lang string, hash int, pos string",
    )


def _hostile_turns():
    parts = ["###", "</turn>", "\\", "#", "\n", " ", "a", "{{ x }}"]
    rnd = random.Random(2)
    return [
        (c, t, rnd.choice(["user", "assistant", "### x", None]), "".join(rnd.choices(parts, k=6)))
        for c in range(40)
        for t in range(rnd.randint(1, 5))
    ] + [(40, 0, "user", None), (40, 1, "assistant", ""), (41, 0, "user", "a"), (41, 0, "user", "a")]


def test_conversations_read_back_whatever_they_say(spark):
    rows = _hostile_turns()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        text = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert conversation_digests(frame.limit(0)).count() == 0


def test_templates_fold_constants_and_refuse_code():
    tree = templates.fold(templates.parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}c{% else %}d{% endif %}"))
    assert tree == (templates.Output(templates.Const("ab1d")),)
    for bad in ("{{ f() }}", "{{ x | nothing }}", "{% if x %}", "{% import os %}", "{{ x[0] }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)
    assert templates.compile_template("{{ x.__class__ }}")({"x": "a"}) == ("", [])


def test_chat_marks_only_assistant_text():
    render = templates.compile_template(chat.CHAT_TEMPLATE, {"escape": chat.escape})
    text, spans = render({"turns": [{"role": "user", "text": "q"}, {"role": "assistant", "text": "a"}]})
    assert [text[a:b] for a, b in spans] == ["a"]


def test_repeated_words_match_a_plain_count():
    rnd = random.Random(3)
    for _ in range(200):
        words = [rnd.choice("abc").encode() for _ in range(rnd.randint(0, 40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert quality.repeated_words(words) == len(inside)


def test_quality_is_learned_from_labels(spark):
    rnd = random.Random(4)
    good = [" ".join(rnd.choices(WORDS, k=40)) for _ in range(150)]
    bad = [" ".join(rnd.choices(["spam!", "buy$", "now%"] + WORDS[:4], k=40)) for _ in range(150)]
    docs = _docs(spark, [*enumerate(good + bad), (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    rows = quality.apply_quality_rules(docs, quality.learn_quality(docs, labels)).collect()
    held_out = [r.kept == (r.doc_id < 150) for r in rows if r.doc_id < 300 and r.doc_id % 2]
    assert np.mean(held_out) > 0.95
    assert all(r.base_failed and not r.kept for r in rows if r.doc_id >= 900)
    nothing = quality.learn_quality(docs, labels.limit(0))
    assert quality.apply_quality_rules(docs, nothing).count() == 302


def test_changed_questions_are_found_if_values_agree(spark, folder):
    item = "Tom has 5 apples and gives 2 apples to Ann, then Tom walks 3.5 km home with 5 pears left."
    changed = "So: Bob has 7 apples and gives 3 apples to Eve, then Bob walks 12 km home with 7 pears left."
    mixed = changed.replace("7 pears", "9 pears")
    docs = _docs(spark, [(1, item.lower()), (2, changed), (3, mixed), (4, None), (5, ""), (6, LONG), (2, changed)])
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = decontamination.find_leaks(docs, bench, folder).collect()
    assert {(r.doc_id, tuple(r.item_ids)) for r in rows} == {(1, (1,)), (2, (1,))} and len(rows) == 2
    assert decontamination.find_leaks(docs.limit(0), bench, folder + "e").count() == 0


def test_long_passages_are_found_beside_edits_and_other_text(spark, folder):
    item = (
        "The miller took the cart along the river and sold the flour at the old market. "
        "The baker saw the cart near the bridge and asked the miller about the price of the flour. "
        "The answer was short."
    )
    edited = item.replace("near the bridge", "near a bridge")
    cut = item[: item.index("The answer")] + "In winter nobody came."
    other = "The baker saw the cart near the bridge. In winter nobody came."
    docs = _docs(spark, [(1, edited), (2, cut), (3, other)])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, folder).collect()
    assert {r.doc_id: r.matched_words for r in found} == {1: 22, 2: 34}


def test_exact_copies_of_any_item_are_found(spark, folder):
    items = [
        "What is 17 plus 25?",
        "Add 3 5 7 9 11 13 15 and 17 now",
        "Anna Berta Carla Doris Emil Frida Gustav Hanna Ida Jakob Karl Lena Mona Nora Otto",
        "Minutes later, who had left the big house?",
    ]
    rows = [(10 * n + k, "so 5 " * k + item + " he said") for n, item in enumerate(items) for k in range(7)]
    docs = _docs(spark, rows + [(100, "What is 18 plus 25?"), (101, "")])
    bench = spark.createDataFrame([*enumerate(items), (9, " ?")], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, folder).collect()
    assert {r.doc_id: r.item_ids for r in found} == {i: [i // 10] for i, _ in rows}


def test_near_duplicates_match_all_pairs(spark, folder):
    rows = _texts() + [(500 + i, f"{LONG} {i}") for i in range(30)]
    got = simhash.near_duplicate_groups(_docs(spark, rows), folder, shard_size=8).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    assert len(got) == len(rows)
    for start in prints:
        reach, todo = {start}, [start]
        while todo:
            here = todo.pop()
            near = {i for i, p in prints.items() if (p ^ prints[here]).bit_count() <= 2} - reach
            reach |= near
            todo += near
        assert next(r.component_id for r in got if r.doc_id == start) == min(reach)


def test_close_links_join_all_close_pairs():
    rnd = np.random.default_rng(5)
    base = rnd.integers(0, 2**63, 400, dtype=np.uint64)
    points = np.unique(np.concatenate([base, base ^ np.uint64(1), base ^ np.uint64(5 << 20), base ^ np.uint64(15)]))
    links = {frozenset(x) for x in simhash.close_links(points, points[:0], 2).tolist()}
    parent = {p: p for p in points.tolist()}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for link in links:
        a, b = link
        parent[root(a)] = root(b)
    for p in points:
        for q in points[np.bitwise_count(points ^ p) <= 2]:
            assert root(int(p)) == root(int(q))


def test_token_files_give_back_every_token(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    rows = sorted(_texts())
    shards = token_files.write_token_files(_docs(spark, rows), folder, path, 2, partitions=3)
    got = {r.doc_id: r for r in token_files.read_token_files(shards).collect()}
    start = 0
    for doc_id, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_folding_tokenizer_gives_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    # Made up for this test: contractions, signs, and marks that combine with letters before them.
    parts = [*"abHJT''.-<|>07 \n\t", "'s", "'LL", "<|endoftext|>", *"éÉ×÷ÿßİΣςжЖ中½٣"]
    parts += ["\u0301", "\u030c", "\u0331", "\u0338", "\u212a", "\xa0", "\x85", "\u3000", "\x1c"]
    rnd = random.Random(11)
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 30))) for _ in range(5000)]
    found = encoding.PieceEncoder(path).encode([*texts, None])
    assert [ids.tolist() for ids in found] == [
        plain.encode(t, add_special_tokens=False).ids for t in [*texts, ""]
    ]


def test_words_are_learned_once_whatever_stands_beside_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = encoding.PieceEncoder(path)
    words = ["alpha", "Beta", "été", "x"]
    encoder.encode([f"{a}{m}{b}{i}" for a in words for b in words for m in "(.,-" for i in range(10)])
    assert len(encoder._known) == len(words) + 4 + 10


def test_any_part_of_a_document_decodes_alone():
    rnd = np.random.default_rng(6)
    # Phrases that come back, so that rules are built on rules.
    phrases = [rnd.integers(0, 6, 9) for _ in range(8)]
    docs = [np.concatenate([phrases[i] for i in rnd.integers(0, 8, n)]) for n in (1, 900, 1, 400, 77)]
    docs = [d.astype(np.uint32) for d in docs]
    shard = token_files.from_bytes(token_files.to_bytes(token_files.compress([1, 2, 3, 4, 5], docs)))
    assert len(shard.rules) and len(shard.symbols) < sum(map(len, docs)) / 4
    for i, doc in enumerate(docs):
        for _ in range(30):
            a, b = sorted(rnd.integers(0, len(doc) + 1, 2).tolist())
            if a < b:
                assert token_files.read_tokens(shard, i, a, b).tolist() == doc[a:b].tolist()


def test_no_frequent_pair_is_left_in_a_token_file():
    rnd = np.random.default_rng(7)
    phrases = [rnd.integers(0, 5000, 200) for _ in range(30)]
    docs = [phrases[i % 30].astype(np.uint32) for i in range(30 * 40)]
    shard = token_files.compress(list(range(len(docs))), docs)
    assert len(shard.symbols) == len(docs)
    shard = token_files.from_bytes(token_files.to_bytes(shard))
    assert (token_files.expand(shard, 0, len(docs)) == np.concatenate(docs)).all()


def test_repeats_match_a_plain_search(spark, folder):
    rows = _texts()
    got = {r.doc_id: r for r in suffixes.remove_repeats(_docs(spark, rows).repartition(4), folder).collect()}
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i, text in sorted(data.items()):
        for p in range(len(text) - 49):
            first.setdefault(text[p : p + 50], i)
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed) == (len(text), int(gone.sum()))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_merged_runs_are_sorted_and_know_their_prefixes():
    rnd = random.Random(7)
    for count in (1, 2, 3, 7):
        rows = [sorted({"".join(rnd.choices("ab", k=rnd.randint(1, 9))).encode() for _ in range(20)}) for _ in range(count)]
        merged = list(suffixes.merge_runs([suffixes.front_code([(s, b"", 0) for s in r]) for r in rows]))
        assert [m[1] for m in merged] == sorted(s for r in rows for s in r)
        for before, row in zip(merged, merged[1:]):
            assert row[0] == suffixes.common_prefix(before[1], row[1], 0)


def test_licence_phrases_and_expressions(spark):
    assert licences.evaluate("MIT OR (GPL-2.0 WITH x AND Apache-2.0)") == ({"mit", "gpl", "apache"}, True)
    assert licences.evaluate("MIT AND GPL-3.0") == ({"mit", "gpl"}, False)
    assert licences.evaluate("(MIT") is None and licences.evaluate("") is None
    texts = ["The MIT-License; permit licenses. mit license", None, "", "éMIT license", "SPDX-License-Identifier: ISC"]
    rows = sorted(licences.scan_licences(_docs(spark, list(enumerate(texts)))).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in rows[:4]] == [
        (7, 2, 1, 5), (0, 0, None, None), (0, 0, None, None), (2, 0, None, None)
    ]
    assert [r.labels for r in rows] == ["mit", "", "", "", "isc"]


def test_archives_give_back_pages_and_single_records(spark, folder):
    pages = [(1, "u", "same"), (5, None, "same"), (3, "u\nv", None), (4, "u", "é" * 200_000), (2, "u", ""), (None, "u", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archive(frame, folder)
    got = {r.record_id: r for r in warc.read_archive(index).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "5"), "5": ("response", None), "3": ("response", None),
        "2": ("revisit", "3"), "4": ("response", None),
    }
    assert got["1"].payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    row = index.where("record_id = '4'").first()
    head, payload = warc.read_record(row.bundle, row.frame, row.place, row.length)
    assert head["WARC-Record-ID"] == "<urn:page:4>" and payload.decode() == "é" * 200_000


def test_damaged_payloads_are_refused():
    # The damage is made up for the test.
    whole = warc.record("1", "u", b"some payload", warc.payload_digest(b"some payload"), None)
    fields = [warc._fields(*r) for r in warc.read_records(whole)]
    assert fields[0]["payload_bytes"] == 12
    for damaged in (whole.replace(b"some pay", b"same pay"), whole[:-8]):
        with pytest.raises(ValueError, match="damaged"):
            [warc._fields(*r) for r in warc.read_records(damaged)]


def test_packing_is_gapless_and_near_its_bound(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_documents(_docs(spark, _texts()), path, 2, 64)
    rows = packing.pack_pieces(pieces, folder, 64, group_size=40).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    bound = packing.lower_bound(rows.length.to_numpy(), 64)
    assert bound <= rows.sequence_id.nunique() <= bound * 1.02 + 1
    assert (rows[rows.piece > 0].length == 64).all()


def test_packing_groups_stay_small_where_gaps_cannot_be_filled(spark, folder, caplog):
    rnd = random.Random(9)
    sizes = [(i, 6 * rnd.randint(2, 7)) for i in range(600)]
    pieces = spark.createDataFrame(sizes, "doc_id long, length long")
    rows = packing.pack_pieces(pieces, folder, 64, group_size=40).toPandas()
    assert sorted(rows.doc_id) == list(range(600))
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.groupby(rows.sequence_id // 2**28).size().max() <= 80
    assert f"packed into {rows.sequence_id.nunique()} sequences" in caplog.text


def test_lower_bound_never_exceeds_a_packing():
    rnd = np.random.default_rng(8)
    for _ in range(100):
        sizes = rnd.integers(1, 65, rnd.integers(1, 60))
        assert packing.lower_bound(sizes, 64) <= packing.best_fit_decreasing(sizes, 64)[0].max() + 1
    assert packing.lower_bound(np.full(10, 33), 64) == 10


def test_languages_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 4 <> 0"))
    rows = language.identify_language(docs.where("doc_id % 4 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = language.identify_language(_docs(spark, [(1, None), (2, ""), (3, "123 !")]), model).collect()
    assert all(r.lang_pred == "und" and r.lang_rejected for r in odd)
