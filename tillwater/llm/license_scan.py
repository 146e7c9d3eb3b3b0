"""Detect license notices using dictionary compression.

A text block containing a license compresses much better with that license's template as the
dictionary, even if it is reflowed, commented out or slightly reworded. Templates are ranked by
bytes saved, and the top candidates are verified with a word-level diff, because a single word such
as "not" or "Lesser" barely affects the compressed size but changes the meaning.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.llm.batches import PerWorker, map_text_column, get_passthrough_columns
from tillwater.llm.license_templates import (
    CUE_WORDS,
    DECISIVE_WORDS,
    TEMPLATES,
    Template,
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+(?:['’][tT]\b)?")
_CLAUSE_END_PATTERN = re.compile(r"[.,;:!?]")
# Negation pattern, and how many words before a notice it may start within the same clause.
_DENIAL = re.compile(r"(?:cannot|neither|never|no longer|nor|not)\b")
_DENIAL_REACH = 2
_LEVEL, _N_WINNERS = 5, 4
# Maximum gap, in words, between matching blocks of the same notice.
_MAX_GAP = 8
_FINDINGS_SCHEMA = (
    "findings array<struct<start: long, end: long, license: string, match: string, "
    "similarity: double, saved_bytes: int, missing: array<string>, added: array<string>>>"
)


class Finding(NamedTuple):
    """A detected notice, with its missing and added words relative to the license template."""

    start: int
    end: int
    license: str
    match: str
    similarity: float
    saved_bytes: int
    missing: list[str]
    added: list[str]


def _normalise_word(word: str) -> str:
    word = word.lower().replace("licenc", "licens").removesuffix(".0")
    return "not" if word.endswith(("n't", "n’t")) else word


def _tokenize(text: str) -> list[str]:
    return [_normalise_word(word) for word in _WORD_PATTERN.findall(text)]


def _encode_words(words: Sequence[str]) -> bytes:
    # Pad the input because zstandard does not search for matches in the last eight bytes.
    return f" {' '.join(words)}{' ' * 8}".encode()


def _build_compressor(dictionary: bytes = b"") -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(_LEVEL, zstd_dict)


def _find_matching_blocks(
    template: list[str], words: list[str]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks around the longest one, as (template start, words start, size)."""
    blocks = SequenceMatcher(
        None, template, words, autojunk=False
    ).get_matching_blocks()[:-1]
    if not blocks:
        return []
    first = last = max(range(len(blocks)), key=lambda index: blocks[index].size)

    def can_extend(current: int, adjacent: int) -> bool:
        left, right = sorted([blocks[current], blocks[adjacent]])
        n_extra_words = (right.b - left.b) - (right.a - left.a)
        return n_extra_words <= min(_MAX_GAP, 2 * blocks[adjacent].size)

    while first > 0 and can_extend(first, first - 1):
        first -= 1
    while last + 1 < len(blocks) and can_extend(last, last + 1):
        last += 1
    return blocks[first : last + 1]


class LicenseScanner:
    """Scans individual texts for license notices, using one compressor per template."""

    def __init__(
        self, templates: list[tuple[str, str]], cues: str, min_similarity: float
    ):
        self._licenses = [license_id for license_id, _ in templates]
        self._wordings = [_tokenize(text) for _, text in templates]
        self._names = [
            frozenset(_tokenize(license_id)) for license_id in self._licenses
        ]
        self._plain = _build_compressor()
        self._primed = [
            _build_compressor(_encode_words(words)) for words in self._wordings
        ]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity
        # Double the template lengths to allow for indentation and comment markers.
        between_cues = (
            part for _, text in templates for part in self._cues.split(text)
        )
        self._margin = 2 * max(map(len, between_cues))
        self._longest = 2 * max(len(text) for _, text in templates)

    def scan(self, text: str) -> list[Finding]:
        """Return all non-overlapping notices in a text, ordered by position."""
        findings = []
        for start, end in self._candidate_blocks(text):
            # Scan long blocks in windows, deferring notices near the end to the next window.
            while start < end:
                stop = min(end, start + 3 * self._longest)
                next_start = stop if stop == end else stop - self._longest
                matches = list(_WORD_PATTERN.finditer(text, start, stop))
                notices = [
                    notice
                    for notice in self._notices(matches)
                    if notice.start < next_start
                ]
                findings += notices
                start = max([next_start, *(notice.end for notice in notices)])
        return findings

    def _candidate_blocks(self, text: str) -> list[list[int]]:
        blocks = []
        for cue in self._cues.finditer(text):
            start = max(0, cue.start() - self._margin)
            end = cue.end() + self._margin
            if blocks and start <= blocks[-1][1]:
                blocks[-1][1] = end
            else:
                blocks.append([start, end])
        return blocks

    def ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) pairs for the words, highest savings first."""
        block = _encode_words(words)
        baseline_size = len(self._plain.compress(block))
        savings = [
            baseline_size - len(compressor.compress(block))
            for compressor in self._primed
        ]
        return sorted(zip(savings, range(len(savings))), key=lambda entry: -entry[0])

    def _notices(self, matches: list[re.Match]) -> Iterator[Finding]:
        """Yield notices in order by finding the best verified one and recursing on both sides."""
        words = [_normalise_word(match[0]) for match in matches]
        if not self._cues.search(" ".join(words)):
            return
        if best := self._best_notice(words):
            best = _apply_negation(best, matches, words)
            yield from self._notices(matches[: best.start])
            first = matches[best.start]
            last = matches[best.end - 1]
            yield best._replace(start=first.start(), end=last.end())
            yield from self._notices(matches[best.end :])

    def _best_notice(self, words: list[str]) -> Finding | None:
        """Verify ranked templates in batches, stopping early once the best finding is exact."""
        vocabulary, verified, best = set(words), [], None
        # Sort by savings but don't filter: in a long block, noise can mask a short template's gain.
        ranking = [
            (saved_bytes, template_idx)
            for saved_bytes, template_idx in self.ranking(words)
            if self._may_fit(self._wordings[template_idx], vocabulary)
        ]
        for offset in range(0, len(ranking), _N_WINNERS):
            batch = ranking[offset : offset + _N_WINNERS]
            verified += [
                finding for entry in batch if (finding := self._confirm(words, *entry))
            ]
            best = max(verified, key=_finding_rank_key, default=None)
            if best and best.match == "exact":
                break
        return best

    def _may_fit(self, template: list[str], vocabulary: set[str]) -> bool:
        """Check that enough template words are present; this prefilter avoids most alignments."""
        n_shared = sum(map(vocabulary.__contains__, template))
        return 2 * n_shared / (len(template) + n_shared) >= self._min_similarity

    def _confirm(self, words: list[str], saved: int, index: int) -> Finding | None:
        """Verify a template with a word-level diff. The finding's span is in word offsets."""
        template = self._wordings[index]
        blocks = _find_matching_blocks(template, words)
        template_indices = {
            pos + offset for pos, _, size in blocks for offset in range(size)
        }
        word_indices = {
            pos + offset for _, pos, size in blocks for offset in range(size)
        }
        start = min(word_indices, default=0)
        end = max(word_indices, default=0) + 1
        similarity = 2 * len(word_indices) / (len(template) + end - start)
        if similarity < self._min_similarity:
            return None
        missing = [
            word for pos, word in enumerate(template) if pos not in template_indices
        ]
        added = [words[pos] for pos in range(start, end) if pos not in word_indices]
        id_mismatch = any(
            word[0].isdigit() or word in self._names[index] for word in missing
        )
        if id_mismatch or DECISIVE_WORDS.intersection(missing + added):
            match = "conflicting"
        else:
            match = "reworded" if missing or added else "exact"
        return Finding(
            start, end, self._licenses[index], match, similarity, saved, missing, added
        )


def _apply_negation(
    finding: Finding, matches: list[re.Match], words: list[str]
) -> Finding:
    """If a negation precedes the finding, extend the span to include it and mark it conflicting."""
    for start in reversed(range(max(0, finding.start - _DENIAL_REACH), finding.start)):
        word = matches[start]
        next_word = matches[start + 1]
        gap = word.string[word.end() : next_word.start()]
        if _CLAUSE_END_PATTERN.search(gap) or ("\n" in gap and next_word[0].istitle()):
            break
        prefix = words[start : finding.start]
        if _DENIAL.match(" ".join(prefix)):
            return finding._replace(
                start=start, match="conflicting", added=prefix + finding.added
            )
    return finding


def _finding_rank_key(finding: Finding) -> tuple:
    n_matched = finding.end - finding.start - len(finding.added)
    return (
        n_matched - len(finding.missing) - len(finding.added),
        finding.match != "conflicting",
    )


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = CUE_WORDS,
    min_similarity: float = 0.8,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the ``findings`` of each text and its sorted, distinct ``licenses``, without a shuffle.

    A finding's ``start`` and ``end`` are code point offsets. Its ``match`` is ``exact`` or
    ``reworded``, ignoring case, punctuation and whitespace. It is ``conflicting`` if a version, a
    word of the license identifier or one of ``DECISIVE_WORDS`` differs, or if the notice is negated
    (e.g. "isn't" or "no longer"). Conflicting findings are reported for review but excluded from
    ``licenses``. Ties between templates are broken by most bytes saved, then by template order.
    Null and empty texts have no findings.
    """
    cue_pattern = "|".join(map(re.escape, cues))
    without_cue = [
        name for name, wording in templates if not re.search(cue_pattern, wording, re.I)
    ]
    if without_cue or not templates:
        raise ValueError(f"Every template must hold a cue; these do not: {without_cue}")
    pairs = [tuple(template) for template in templates]
    scanner = PerWorker(
        docs.sparkSession, LicenseScanner, pairs, cue_pattern, min_similarity
    )

    def find_licenses(texts: pa.Array) -> list:
        findings = [[]] * len(texts)
        has_cue = pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
        for row in np.flatnonzero(has_cue):
            findings[row] = scanner.get().scan(texts[row].as_py())
        return [findings]

    scanned = map_text_column(
        docs,
        text,
        get_passthrough_columns(keep, ["licenses"]),
        find_licenses,
        _FINDINGS_SCHEMA,
    )
    accepted = F.filter("findings", lambda finding: finding["match"] != "conflicting")
    return scanned.withColumn(
        "licenses", F.array_sort(F.array_distinct(accepted["license"]))
    )
