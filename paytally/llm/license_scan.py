"""Which licence each file of a tree is under.

A file's own notice comes first: the stretch of words whose sparse TF-IDF vector
is closest by cosine to that of a licence template.  Neither the words around it
nor line breaks and comment signs within it count.  The version is the one that the
notice names, and a choice of licences is kept as in "MIT OR Apache-2.0".  A file without a notice takes
the licence of the licence file, such as LICENSE or COPYING, in its own directory
or the nearest one above it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm import license_texts
from paytally.llm.storage import stored
from paytally.session import ship_package

MIN_COSINE = 0.6
# A whole licence text is only recognized from here on: licences that share passages are closer than notices.
MIN_TEXT_COSINE = 0.8
# Lengths of the stretches that are compared with a template, in eighths of its own length.
STRETCHES = (7, 8)
# LICENSE, COPYING.txt, LICENSE-MIT and LICENSE-2.0.txt, but not license-plates.py.
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice|unlicense)(?:\.[^/]*|[-_](?:[^/.]|\.(?=[0-9]))+(?:\.(?:txt|md|rst))?)?$"
# Licences that notices write out, and the first part of their identifiers.
WRITTEN_OUT = (
    ("apache(?: software)?(?: license)?", "apache"),
    ("gnu general public license", "gpl"),
    ("gnu (?:lesser|library) general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license", "mpl"),
)

_TERM = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


def terms(text: str) -> list[str]:
    """Lower-case words and numbers; dots and hyphens inside them stay."""
    return _TERM.findall(text.lower())


def _with_identifiers(words: list[str]) -> str:
    """The words as one line, with versions as in 2.0 and written-out licences as in gpl-2.0."""
    line = re.sub(r"\b(?:version |v[. ]?)(\d)(?![\d.]*\d)", r"\1.0", " ".join(words))
    line = re.sub(r"\b(?:version |v[. ]?)(?=\d\.\d)", "", line)
    for name, short in WRITTEN_OUT:
        line = re.sub(rf"\b{name} (?=\d\.\d)", f"{short}-", line)
    return line


def _squared_lengths(ids: np.ndarray, squares: np.ndarray, length: int) -> np.ndarray:
    """The squared length of the term vector of each stretch of ``length`` places; ``squares`` are the squared weights.

    A term's n-th place in a stretch adds 2n - 1 squared weights, so that n places make n squared.
    """
    wide = len(ids) + length
    key = ids * wide + np.arange(len(ids))
    place = np.sort(key)
    rank = np.searchsorted(place, key)
    behind = rank + 1 - np.searchsorted(place, np.maximum(key - length + 1, ids * wide))
    ahead = np.searchsorted(place, key + length) - rank
    come, go = (np.concatenate([[0.0], np.cumsum(squares * (2 * n - 1))]) for n in (behind, ahead))
    return come[length:] - go[:len(go) - length]


class Matcher:
    """Finds the stretch of a text that is closest to a licence template.

    Terms are pairs of neighbouring words, so that a name like MIT, which is
    also a common German word, only counts where it stands as in a notice.  A
    term weighs the more, the fewer licences use it, whatever texts are scanned.
    """

    def __init__(self):
        whole = license_texts.full_texts()
        templates = [*whole, *license_texts.notices()]
        # The first templates are whole texts.
        self.whole = len(whole)
        self.names = [name for name, _ in templates]
        split = [terms(text) for _, text in templates]
        self.words = {w: i for i, w in enumerate(sorted({w for words in split for w in words}))}
        coded = [self._pairs(np.array([self.words[w] for w in words], np.int64)) for words in split]
        # Identifiers as notices join them by "or" and "and"; any version counts.
        self.cased = {(x := re.sub(r"-\d\.\d$", "", name)).lower(): x for name in self.names if " " not in name}
        known = "|".join(sorted(map(re.escape, self.cased), key=len, reverse=True))
        self.mention = rf"(?:the )?({known})(-\d\.\d)?(?:-only|-or-later)?(?: license)?(?![\w.-])"
        self.choice = re.compile(rf"(?<![\w.-]){self.mention}(?: (?:or|and) {self.mention})+")
        self.lengths = [len(x) for x in coded]
        self.known = np.unique(np.concatenate(coded))
        found = [np.searchsorted(self.known, x) for x in coded]
        licences = sorted(set(self.names))
        used = np.zeros((len(self.known), len(licences)), bool)
        for name, x in zip(self.names, found, strict=True):
            used[x, licences.index(name)] = True
        # The last weight is that of all terms in no template.
        self.weight = np.log((1.0 + len(licences)) / np.append(used.sum(axis=1), 1))
        self.vectors = np.zeros((len(self.known) + 1, len(templates)), np.float32)
        for i, x in enumerate(found):
            vector = np.bincount(x, minlength=len(self.weight)) * self.weight
            self.vectors[:, i] = vector / np.linalg.norm(vector)

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return words[:-1] * len(self.words) + words[1:]

    def _as_written(self, words: list[str], start: int, end: int, name: str) -> str:
        """The licence that the notice at ``words[start:end]`` names: its version, and others to choose from or to add."""
        margin = max(2, (end - start) // 7)
        family, _, version = name.rpartition("-")
        if re.fullmatch(r"\d\.\d", version):
            versions = re.findall(r"(?<![\d.])\d\.\d(?![\d.]*\d)", _with_identifiers(words[max(0, start - margin):end + margin]))
            if versions and version not in versions:
                name = f"{family}-{versions[0]}"
        for choice in self.choice.finditer(_with_identifiers(words[max(0, start - 12):end + 12])):
            parts = re.findall(rf"(?:\b(or|and) )?{self.mention}", choice[0])
            names = [self.cased[x] + number for _, x, number in parts]
            if name in names:
                return names[0] + "".join(f" {joint.upper()} {x}" for (joint, *_), x in zip(parts[1:], names[1:], strict=True))
        return name

    def best(self, text: str, min_cosine: float = MIN_COSINE) -> tuple[float, str | None]:
        """The highest cosine of any stretch with any template, and its licence; ``(0.0, None)`` below ``min_cosine``.

        A whole licence text comes before the headers and notices within it.
        Of equals, the longest template counts, then the first name.  Several
        licences joined by "or" or "and" are returned as they are joined, without parentheses.
        """
        words = terms(text)
        if len(words) < 2:
            return 0.0, None
        word = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        key = np.where((word[:-1] >= 0) & (word[1:] >= 0), self._pairs(word), -1)
        term = np.minimum(np.searchsorted(self.known, key), len(self.known) - 1)
        term = np.where(self.known[term] == key, term, len(self.known))
        # No stretch is closer to a template than the part of the template whose terms occur in the text at all.
        present = np.unique(term)
        limit = np.square(self.vectors[present]).sum(axis=0) + 1e-5
        if limit.max() < min_cosine ** 2:
            return 0.0, None
        own: dict[str, int] = {}
        ids = np.array([own.setdefault(w, len(own)) for w in words], np.int64)
        ids, squares = ids[:-1] * len(own) + ids[1:], self.weight[term] ** 2
        for least, templates in ((max(min_cosine, MIN_TEXT_COSINE), range(self.whole)), (min_cosine, range(self.whole, len(self.names)))):
            found, sizes = [], {}
            for i in templates[0] + np.flatnonzero(limit[templates.start:templates.stop] >= least ** 2):
                dots = np.concatenate([[0.0], np.cumsum((self.vectors[:, i] * self.weight)[term])])
                for length in {min(len(ids), -(-self.lengths[i] * k // 8)) for k in STRETCHES}:
                    if length not in sizes:
                        sizes[length] = np.sqrt(np.maximum(_squared_lengths(ids, squares, length), 1e-9))
                    cosines = (dots[length:] - dots[:-length]) / sizes[length]
                    at = int(cosines.argmax())
                    cosine = round(min(float(cosines[at]), 1.0), 6)
                    if cosine >= least:
                        found.append((-cosine, -self.lengths[i], self.names[i], at, at + length + 1))
            if found:
                cosine, _, name, start, end = min(found)
                return -cosine, self._as_written(words, start, end, name) if templates.start else name
        return 0.0, None


def _is_license_file(path: Column) -> Column:
    return F.coalesce(path.rlike(LICENSE_FILE), F.lit(False))


def notices(files: DataFrame, matcher: Matcher, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(path, is_license_file, license, cosine)``: the best notice in each text, null where none is close enough."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                cosine, name = matcher.best(text.as_py() or "", min_cosine)
                found.append((name, cosine if name else None))
            names, cosines = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("is_license_file"), pa.array(names, pa.string()), pa.array(cosines, pa.float64())], ["path", "is_license_file", "license", "cosine"])

    rows = files.select("path", _is_license_file(F.col("path")).alias("is_license_file"), "text")
    return rows.mapInArrow(run, "path STRING, is_license_file BOOLEAN, license STRING, cosine DOUBLE")


def scan(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(path, license, cosine, directory)`` for every row of ``files (path, text)``.

    ``directory`` is null where the notice is the file's own, else the
    directory whose licence file applies.  All three are null where nothing
    applies.  If the licence files of a directory name several licences, such
    as LICENSE-MIT and LICENSE-APACHE, there is a choice between them; a NOTICE
    only counts where no other file names one.  Null texts have no notice, and a null path
    has no directory.  Rows that repeat are each returned.
    """
    found = stored(notices(files, Matcher(), min_cosine).withColumn("dir", F.regexp_replace("path", r"/?[^/]*$", "")), "license-notices")
    # The few licences there are bound each directory's set.
    rank = F.struct(F.col("path").rlike(r"(?i)notice[^/]*$").alias("notice"), (-F.col("cosine")).alias("far"))
    owners = found.filter("is_license_file AND license IS NOT NULL AND dir IS NOT NULL").groupBy("dir").agg(
        F.min(rank).alias("best"), F.collect_set(F.when(~rank["notice"], F.split("license", " OR "))).alias("named"), F.min("license").alias("noticed"))
    choice = F.array_join(F.array_sort(F.array_distinct(F.flatten("named"))), " OR ")
    owners = stored(owners.select(
        F.col("dir").alias("directory"), F.when(F.col("best.notice"), F.col("noticed")).otherwise(choice).alias("from_dir"), (-F.col("best.far")).alias("dir_cosine")), "license-directories")
    # Each directory once, with itself and all directories above it; the root is the empty path.
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    levels = found.select("dir").distinct().filter("dir IS NOT NULL").select("dir", F.explode(F.array_distinct(above)).alias("directory"))
    nearest = levels.join(owners, "directory").groupBy("dir").agg(F.max(F.struct(F.length("directory"), "directory", "from_dir", "dir_cosine")).alias("near"))
    nearest = stored(nearest.select("dir", "near.directory", "near.from_dir", "near.dir_cosine"), "license-nearest")
    own = F.col("license").isNotNull()
    return found.join(nearest, "dir", "left").select(
        "path", F.coalesce("license", "from_dir").alias("license"), F.when(own, F.col("cosine")).otherwise(F.col("dir_cosine")).alias("cosine"),
        F.when(~own, F.col("directory")).alias("directory"))
