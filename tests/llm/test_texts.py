"""Fingerprints, tokens, personal data and licences."""

import random
import re

import numpy as np
import pytest
import sentencepiece
from llm_rows import docs, odd_texts, prose
from pyspark.sql import functions as F

from paytally.llm import bottomk, license_scan, license_texts, pii, sentencepiece_codec


@pytest.fixture(scope="module")
def matcher():
    return license_scan.Matcher()


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_resemblance(spark):
    a, b = prose(3000, 1), prose(1500, 2)
    texts = [a, a[:9000] + " " + b, b, *odd_texts()]
    rows = bottomk.with_next(bottomk.with_sketch(docs(spark, texts).select("doc_id", "text"), "text", "sketch"), ["text", "sketch"], n_blocks=5)
    got = sorted(rows.select("doc_id", "text", "next_text", bottomk.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near"),
                             bottomk.distinct_shingles(F.col("sketch")).alias("n"), bottomk.containment(F.col("sketch"), F.col("next_sketch")).alias("inside")).collect())
    for i, r in enumerate(got):
        mine, other = shingles(texts[i]), shingles(texts[(i + 1) % len(texts)])
        assert (r.text, r.next_text) == (texts[i], texts[(i + 1) % len(texts)])
        assert abs(r.near - (len(mine & other) / len(mine | other) if mine | other else 1)) < 0.15
        assert abs(r.n - len(mine)) <= 0.3 * len(mine)
        assert abs(r.inside - (len(mine & other) / len(mine) if mine else 1)) < 0.3


def test_registered_fingerprints_compare_edited_and_next_texts(spark, scratch_dir):
    import hashlib

    # Ids far apart, in no order, one twice and one missing.
    ids = [5 << 58, -7, 3, 3, 1 << 60, None, 12]
    texts = [prose(60, 1), "é😀" * 5, "", None, prose(61, 2), "x y z", prose(59, 3)]
    for blocks in ("1", "3"):
        spark.conf.set("spark.sql.shuffle.partitions", blocks)
        folder = f"{scratch_dir}/{blocks}"
        docs(spark, texts, ids=ids).write.parquet(f"{folder}/documents.parquet")
        got = {r.doc_id: r for r in bottomk.document_fingerprints(spark, folder).collect()}
        in_order = [(None, "x y z"), (-7, texts[1]), (3, ""), (3, ""), (12, texts[6]), (5 << 58, texts[0]), (1 << 60, texts[4])]
        in_order.sort(key=lambda r: -(1 << 63) if r[0] is None else r[0])
        for i, (doc_id, text) in enumerate(in_order):
            half = len(text) // 2
            edited = text[:len(text) - half] + in_order[(i + 1) % len(in_order)][1][:half]
            if doc_id != 3:
                assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), doc_id
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_merged_sketches_equal_the_sketch_of_the_whole(spark):
    parts = spark.createDataFrame([("g", list(range(i, 900, 3))) for i in range(3)] + [("h", [4, 9])], "k STRING, sketch ARRAY<BIGINT>")
    got = {r.k: r.sketch for r in bottomk.merge_groups(parts, ["k"]).collect()}
    assert got == {"g": list(range(128)), "h": [4, 9]}


def test_ids_equal_the_models_own_and_decode_to_the_text(spark):
    model = sentencepiece_codec.read_model()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = [*odd_texts(), *("".join(rng.choice("  \n\tthe inéd日😀<0x>.,#") for _ in range(rng.randrange(300))) for _ in range(300)), " " * 50, "ontheinded" * 400]
    tokens = sentencepiece_codec.encode(docs(spark, texts), model)
    got = sorted(sentencepiece_codec.decode(tokens, model).collect())
    assert [r.ids for r in got] == [own.encode(t or "") for t in texts]
    assert [r.text for r in got] == [t or "" for t in texts]
    assert sentencepiece_codec.encode(docs(spark, texts).limit(0), model).count() == 0


PATTERNS = {  # the strict patterns, as plain regular expressions
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def strict(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(digits[::-1])) % 10 == 0):
                continue
            yield f"{kind}:{m.start()}:{m.end()}"


def test_strict_spans_match_the_patterns():
    rng = random.Random(4)
    for _ in range(20000):
        text = "".join(rng.choice("a@b.c-_+1 2()3.45x@é") for _ in range(rng.randrange(60)))
        assert pii._written(pii.base_spans(text)) == ",".join(strict(text))


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers in reserved ranges.
    texts = [f"{prose(8, i)} mail ann.{i}@example.com or call +1 (310) 555-0{100 + i} now" for i in range(60)]
    texts += [f"{prose(4, i)} +1 (310) 555-0100 4111111111111111 end" for i in range(3)] + [f"card 4111111111111111 {prose(4, i)}" for i in range(60)]
    texts += ["", None, "version 1.2.3 of 2015-01-02 costs 1234567", prose(50, 1)]
    table = docs(spark, texts)
    got = sorted(pii.find(table).collect())
    assert all(set(filter(None, r.base.split(","))) <= set(r.spans.split(",")) for r in got)
    assert all("card" in r.spans and "card" not in r.base for r in got[60:63])
    assert [r.spans for r in got[-4:]] == [""] * 4
    masked = {r.doc_id: r for r in pii.mask(table).collect()}
    assert masked[0].text.endswith("mail [EMAIL] or call [PHONE] now") and masked[0].n_chars == len(masked[0].text)
    assert masked[len(texts) - 3].text is None and masked[len(texts) - 1].text == texts[-1]
    assert pii.mask(table).columns == table.columns and pii.find(table.limit(0)).count() == 0


def test_licences_come_from_the_notice_or_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING.txt", "Licensed under the Apache License,\nVersion 2.0."), ("a/b/c/x.py", "print(1)"),
             ("a/y.py", "# " + prose(5, 1) + "\n# Licensed under CC BY-NC 4.0."), ("a/z.py", None), ("top.py", "the license plate of a car is under the bumper"), (None, ""), ("a/z.py", None)]
    got = license_scan.scan(spark.createDataFrame(files, "path STRING, text STRING")).collect()
    found = {r.path: (r.license, r.directory) for r in got}
    assert len(got) == len(files)
    assert found == {"a/LICENSE": ("MIT", None), "a/b/COPYING.txt": ("Apache-2.0", None), "a/b/c/x.py": ("Apache-2.0", "a/b"), "a/y.py": ("CC-BY-NC-4.0", None),
                     "a/z.py": ("MIT", "a"), "top.py": (None, None), None: (None, None)}
    assert license_scan.scan(spark.createDataFrame([], "path STRING, text STRING")).count() == 0


def test_words_around_a_notice_do_not_count(matcher):
    notice = "Licensed under the Apache License, Version 2.0."
    for text in (notice, f"Copyright 2021 Example. {notice}", f"Our code is {notice}", f"{prose(900, 1)} {notice} {prose(900, 2)}", "/* Licensed under the\n * Apache License,\n * Version 2.0. */"):
        assert matcher.best(text) == (1.0, "Apache-2.0")
    for text in ("", prose(900, 1), "the licence plate of a car under the bumper", "released under pressure by the license office"):
        assert matcher.best(text) == (0.0, None)


@pytest.mark.parametrize(("text", "name"), [
    ("Apache License, Version 1.1", "Apache-1.1"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("This text is licensed under CC BY-SA 3.0.", "CC-BY-SA-3.0"),
    ("Licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
    ("license = Apache-2.0 OR MIT", "Apache-2.0 OR MIT"),
    ("SPDX-License-Identifier: GPL-2.0-only AND MIT", "GPL-2.0 AND MIT"),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", "Apache-2.0 OR MIT"),
    ("MIT License\n\nCopyright (c) 2021 Example", "MIT"),
    ("MIT License\n\nCopyright 2021 Example", "MIT"),
    ("Released under the ISC License", "ISC"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
])
def test_versions_and_choices_are_kept(matcher, text, name):
    assert matcher.best(text)[1] == name
    assert matcher.best(f"{prose(200, 1)}\n{text}\n{prose(200, 2)}")[1] == name


def test_several_licence_files_give_a_choice(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE-MIT", "The MIT License (MIT)"), ("a/LICENSE-APACHE", notice), ("a/x.rs", "x"), ("b/NOTICE", notice), ("b/COPYING", "The MIT License (MIT)"), ("b/y", ""),
             ("c/NOTICE.txt", notice), ("c/z", None), ("d/license-plates.py", notice), ("d/w", "w")]
    found = {r.path: r.license for r in license_scan.scan(spark.createDataFrame(files, "path STRING, text STRING")).collect()}
    assert [found[x] for x in ("a/x.rs", "b/y", "c/z", "d/w", "a/LICENSE-MIT")] == ["Apache-2.0 OR MIT", "MIT", "Apache-2.0", None, "MIT"]


def test_lengths_of_stretches_follow_their_definition():
    rng = np.random.default_rng(0)
    ids, squares = rng.integers(0, 5, 40), rng.random(5)
    for length in (1, 3, 17, 40):
        expected = [(np.bincount(ids[i:i + length], minlength=5) ** 2 * squares).sum() for i in range(41 - length)]
        assert np.allclose(license_scan._squared_lengths(ids, squares[ids], length), expected)


def test_headers_and_whole_licences_are_told_apart(matcher):
    header = """# This file is part of Example.
# Example is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
    assert matcher.best(header + prose(300, 1))[1] == "GPL-2.0"
    assert matcher.best(header.replace("version 2", "version 3") + prose(300, 1))[1] == "GPL-3.0"
    texts = dict(license_texts.full_texts())
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "BSD-2-Clause", "CC-BY-4.0"} <= texts.keys()
    for name, text in texts.items():
        assert matcher.best(f"Example, copyright 2021 by its authors\n\n{text}\n{prose(30, 2)}")[1] == name
    for name, text in license_texts.notices():
        assert matcher.best(text) == (1.0, name)
