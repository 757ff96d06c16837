"""Jobs over a whole documents table, compared column by column with plain Python.

All texts, addresses and numbers are made up for the tests.
"""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from conftest import tables_dir
from llm_rows import docs, odd_texts, prose

import corpus_pipeline
from paytally.llm import mixing, pii, quality, sentencepiece_codec, sharding, simhash, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PERSONAL = [
    "write to ana.b@mail.example.org, or bo@x.y. Host 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5",
    "😀 card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +49 (30) 1234-5678 or +1 23",
    "4111-1111-1111-1111, 4111111111111111 +1 555 0100 200 300 400 a@b a@b.c@d.e 999999999999999999999",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    passage, almost = prose(70, 9), prose(49, 8)
    found = [*odd_texts(), f"start {passage} end", f"{prose(20, 3)} {passage} {prose(10, 4)} {passage}", passage, f"{almost} left", f"{almost} right",
             *PERSONAL, prose(400, 5), prose(400, 5) + " more", prose(400, 5).upper()]
    # Ids neither start at 0 nor follow the order of the rows.
    return {(i * 37) % 101 + 5: text for i, text in enumerate(found)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    sources = [["a", "b", None, "a"][i % 4] for i in range(len(texts))]
    docs(spark, list(texts.values()), sources, list(texts)).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def by_id(df, texts):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_repeated_windows_are_removed(spark, folder, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    got = by_id(substring_dedup.documents_without_repeats(spark, folder), texts)
    for i, all_words in words.items():
        gone = {at + k for at in range(len(all_words) - 49) if first[tuple(all_words[at:at + 50])] < i for k in range(50)}
        kept = " ".join(w for at, w in enumerate(all_words) if at not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(all_words), len(gone), digest(kept))
    assert sum(r.n_removed > 0 for r in got.values()) > 3


def test_fingerprints_and_their_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = by_id(simhash.simhash_components(spark, folder), texts)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_sources_are_mixed_to_their_targets(spark, folder, texts):
    got = by_id(mixing.mixed_documents(spark, folder), texts)
    source = {i: ["a", "b", None, "a"][at % 4] for at, i in enumerate(texts)}
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    total = {s: sum(n for i, n in size.items() if source[i] == s) for s in ("a", "b", None)}
    # Sources share by weight; whoever is above three times its size stops there and the rest is shared again.
    target, weight = {}, {"a": 5, "b": 2, None: 1}
    while len(target) < 3:
        left = sum(total.values()) - sum(target.values())
        share = {s: left * w / sum(w for s, w in weight.items() if s not in target) for s, w in weight.items() if s not in target}
        over = {s: 3.0 * total[s] for s in share if share[s] > 3 * total[s]}
        target |= over or share
    taken = defaultdict(int)
    for i, r in got.items():
        assert (r["size"], r.source_size, r.target) == (size[i], total[source[i]], pytest.approx(target[source[i]]))
        assert 0 <= r.taken <= 3 * size[i] and (r.taken % size[i] == 0 if size[i] else True)
        taken[source[i]] += r.taken
    for s in total:
        assert abs(taken[s] - target[s]) <= max(n for i, n in size.items() if source[i] == s)
    assert got == by_id(mixing.mixed_documents(spark, folder), texts)


def test_shards_take_all_rows_evenly(spark, folder, texts):
    got = by_id(sharding.document_shards(spark, folder), texts)
    for i, text in texts.items():
        data = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law, got[i].grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
    slots = defaultdict(list)
    for r in got.values():
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(number))) % 10 == 0


def base_spans(text):
    """(kind, start, end) of every span that the plain patterns and their checks accept."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, m.start(), m.end()) for kind, pattern, accept in kinds for m in re.finditer(pattern, text) if accept(m)]


def test_personal_data_holds_every_plain_match(spark, folder, texts):
    got = by_id(pii.document_spans(spark, folder), texts)
    for i, text in texts.items():
        want = base_spans(text or "")
        n = Counter(kind for kind, *_ in want)
        joined = [f"{kind}:{start}:{end}" for kind, start, end in want]
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == (n["email"], n["ip"], n["card"], n["phone"])
        assert got[i].base_sha256 == digest(",".join(joined))
        assert set(joined) <= set(got[i].spans.split(","))
    assert sum(r.n_card for r in got.values()) == 3


def test_token_ids_equal_the_librarys(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_codec.read_model())
    got = by_id(sentencepiece_codec.document_tokens(spark, folder), texts)
    for i, text in texts.items():
        ids = model.encode(text or "")
        assert (got[i].n_tokens, got[i].ids, got[i].decoded_sha256) == (len(ids), ids, digest(model.decode(ids)))


def test_scores_hold_on_documents_without_known_labels(spark):
    folder = tables_dir("sf0.001")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    rows = by_id(quality.document_quality(spark, folder), ids)
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    held = [r.predicted == labels[i] for i, r in rows.items() if r.held_out and labels.get(i) is not None]
    assert len(held) > 10 and sum(held) / len(held) >= 0.9


def test_the_whole_pipeline_leaves_clean_distinct_documents(spark):
    folder = tables_dir("sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    groups = {r.doc_id: r.component_id for r in simhash.simhash_components(spark, folder).collect()}
    assert len(kept) > 20 and kept <= groups.keys() and len({groups[i] for i in kept}) == len(kept)
    model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_codec.read_model())
    assert not any(base_spans(model.decode(r.ids)) for r in rows)
