"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly
(Wu and Manber, CACM 1992). An Aho-Corasick automaton finds all seeds in a single pass over the
text, and fuzzy matching then runs only around those hits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tabwright.llm.support.rows import pack_row, text_or_empty, unpack_row

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
MIN_SEED_CHARS = 4
MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(MATCH_TYPE)})


def normalize_text(text: str) -> str:
    """Lowercase ASCII letters and join the words of ``text`` with single spaces."""
    return b" ".join(text.encode().translate(BYTE_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies the license ``label``, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if len(normalize_text(self.phrase)) < MIN_SEED_CHARS * self.max_edits + 1:
            raise ValueError(
                f"{self.phrase!r} is too short to allow {self.max_edits} edits"
            )


# Names and opening phrases of common licenses.
COMMON_NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = COMMON_NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of whole-word notice matches in text order.

    Each match has the notice's ``label`` and ``phrase``, the index of its first ``word``, code
    point offsets ``start`` and ``end`` (zero-based, end exclusive), the edit distance ``edits`` and
    a ``score`` of 1 - edits / normalized phrase length. Case and punctuation do not count as edits.
    Overlapping matches of one notice are resolved by fewest edits, then earliest, then shortest.

    Null and empty texts have no words or matches. Each row is scanned in full and independently,
    without a shuffle, so duplicate rows are preserved. Existing columns with these two names are
    replaced.
    """
    notices = tuple(dict.fromkeys(notices))

    @arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = NoticeMatcher(notices)
        for texts in batches:
            yield pa.array(
                [matcher.scan(text.as_py()) for text in texts], SCAN_RESULT_TYPE
            )

    scanned = pack_row(docs, scan(text_or_empty(text_column)).alias("scan"))
    return unpack_row(scanned, n_words=col("scan.n_words"), notices=col("scan.notices"))


class NoticeMatcher:
    """Match license notices using exact seed lookup followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._phrases = {notice: normalize_text(notice.phrase) for notice in notices}
        self._patterns = {}
        self._seeds = ahocorasick.Automaton()
        for notice, phrase in self._phrases.items():
            edit_limits, literal = range(notice.max_edits + 1), regex.escape(phrase)
            self._patterns[notice] = [
                regex.compile(f"(?:{literal}){{e<={n}}}") for n in edit_limits
            ]
            seed_bounds = (
                len(phrase) * i // len(edit_limits) for i in range(len(edit_limits) + 1)
            )
            for start, end in pairwise(seed_bounds):
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, end)])
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """Return the word count and matches for one text, as described in ``scan_licenses``."""
        normalized = f" {normalize_text(text)} "
        verified = (
            (edits, start, end, notice)
            for notice, start, end in self._candidates(normalized)
            if (edits := self._least_edits(notice, normalized[start:end])) is not None
        )
        covered, matches = set(), []
        for edits, start, end, notice in sorted(verified, key=lambda match: match[:3]):
            positions = {(notice, pos) for pos in range(start, end)}
            if covered.isdisjoint(positions):
                covered |= positions
                matches.append((start, end, notice.label, notice.phrase, edits))
        n_words = 0 if normalized == "  " else normalized.count(" ") - 1
        return n_words, (
            list(_map_to_original_spans(text, normalized, sorted(matches)))
            if matches
            else []
        )

    def _candidates(self, normalized: str) -> set[tuple[LicenseNotice, int, int]]:
        """Return whole-word candidate spans around each seed hit, allowing for ``max_edits``."""
        candidates = set()
        for hit_end, seed_entries in (
            self._seeds.iter(normalized) if self._phrases else ()
        ):
            for notice, seed_end in seed_entries:
                start, shifts = hit_end + 1 - seed_end, range(
                    -notice.max_edits, notice.max_edits + 1
                )
                left_bounds = _filter_space_positions(
                    normalized, (start - 1 + shift for shift in shifts)
                )
                right_bounds = _filter_space_positions(
                    normalized, (start + len(self._phrases[notice]) + s for s in shifts)
                )
                candidates.update(
                    (notice, a + 1, b)
                    for a in left_bounds
                    for b in right_bounds
                    if a < b
                )
        return candidates

    def _least_edits(self, notice: LicenseNotice, candidate: str) -> int | None:
        patterns = enumerate(self._patterns[notice])
        return next(
            (edits for edits, pattern in patterns if pattern.fullmatch(candidate)), None
        )


def _filter_space_positions(normalized: str, positions: Iterator[int]) -> list[int]:
    return [
        pos
        for pos in positions
        if 0 <= pos < len(normalized) and normalized[pos] == " "
    ]


def _map_to_original_spans(
    text: str, normalized: str, matches: list[tuple]
) -> Iterator[dict]:
    """Map sorted matches in the normalized text to word indices and spans in the original text."""
    spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    word_index, prev_start = 0, 1
    for start, end, label, phrase, edits in matches:
        word_index = word_index + normalized.count(" ", prev_start, start)
        prev_start = start
        yield {
            "label": label,
            "phrase": phrase,
            "word": word_index,
            "start": spans[word_index][0],
            "end": spans[word_index + normalized.count(" ", start, end)][1],
            "edits": edits,
            "score": 1 - edits / len(normalize_text(phrase)),
        }
