"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Passages are matched to licence templates by cosine similarity of sparse TF-IDF vectors. A passage
is a sentence, a line, a paragraph, a comment block or the whole text, so headers of any length are
detected, as are notices that share a line with other sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ParameterError
from tripmart.llm.arrays import run_start_mask, distinct, concat_ranges, hash_words
from tripmart.llm.license_templates import RIGHTS_RESERVED, get_standard_templates
from tripmart.llm.rows import valid_text, with_result, workspace
from tripmart.llm.terms import document_frequencies, plain_words
from tripmart.operators.joins import skew_join
from tripmart.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

_NUM_HASH_BUCKETS = 1 << 18
_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser|lib))?$"
)
_COMMENT_LINE = re.compile(r"\s*(#|//|/\*|\*|--|;|%|<!--)")
# Matches sentence punctuation, plus the dashes, pipes and comment markers around inline notices.
_SENTENCE_END = re.compile(r"""[.!?;|#/*-]["')\]]*(?:\s|$)""", re.ASCII)


def _buckets(words: list[bytes]) -> np.ndarray:
    return (hash_words(words) & np.uint64(_NUM_HASH_BUCKETS - 1)).view(np.int64)


class TemplateMatcher:
    """Matches text against template TF-IDF vectors, stored over the template vocabulary only."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], idf: np.ndarray, threshold: float
    ):
        self._idf = idf.astype(np.float32)
        self._threshold = threshold
        self._licenses, texts = zip(*sorted(templates))
        words = list(map(plain_words, texts))
        template_ids = np.arange(len(words)).repeat(list(map(len, words)))
        template_ids, terms, weights = self._vectors(
            template_ids, _buckets(list(chain(*words)))
        )
        self._terms = distinct(terms)
        self._is_used = np.bincount(terms, minlength=_NUM_HASH_BUCKETS) > 0
        self._weights = np.zeros((len(self._terms), len(texts)))
        self._weights[self._terms.searchsorted(terms), template_ids] = weights

    def best(self, text: str) -> tuple[str | None, float | None]:
        """Return the best-matching licence across all passages and its cosine similarity.

        "All rights reserved" is returned only when nothing else matches, because many open-source
        licences start with it.
        """
        matches = [
            (license_id == RIGHTS_RESERVED, -score, license_id)
            for license_id, score in self._matches(text)
        ]
        if not matches:
            return None, None
        _, negated_score, license_id = min(matches)
        return license_id, -negated_score

    def _matches(self, text: str) -> Iterator[tuple[str, float]]:
        lines = text.splitlines()
        line_sentences = [
            list(map(plain_words, _SENTENCE_END.split(line))) for line in lines
        ]
        line_words = [list(chain(*sentences)) for sentences in line_sentences]
        starts, ends = _passages(lines, line_words, line_sentences)
        passage_ids = np.arange(len(starts)).repeat(ends - starts)
        terms = _buckets(list(chain(*line_words)))[concat_ranges(starts, ends - starts)]
        passage_ids, terms, weights = self._vectors(passage_ids, terms)
        in_vocab = self._is_used[terms]
        passage_ids = passage_ids[in_vocab]
        terms = terms[in_vocab]
        weights = weights[in_vocab]
        # A passage's norm over the template vocabulary is an upper bound on its cosine similarity.
        is_candidate = np.bincount(passage_ids, weights**2) >= self._threshold**2 - 1e-6
        for passage_id in np.flatnonzero(is_candidate):
            span = slice(*passage_ids.searchsorted([passage_id, passage_id + 1]))
            scores = (
                weights[span] @ self._weights[self._terms.searchsorted(terms[span])]
            ).round(6)
            if scores.max() >= self._threshold:
                yield self._licenses[scores.argmax()], float(scores.max())

    def _vectors(
        self, row_ids: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert term occurrences to L2-normalized TF-IDF vectors as sorted (row, term, weight)."""
        occurrences = np.sort(row_ids * _NUM_HASH_BUCKETS + terms)
        run_starts = np.flatnonzero(run_start_mask(occurrences))
        row_ids, terms = np.divmod(occurrences[run_starts], _NUM_HASH_BUCKETS)
        weights = (
            1 + np.log(np.diff(run_starts, append=len(occurrences)))
        ) * self._idf[terms]
        return (
            row_ids,
            terms,
            weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids],
        )


def _passages(
    lines: list[str],
    line_words: list[list[bytes]],
    line_sentences: list[list[list[bytes]]],
) -> np.ndarray:
    """Return the start (inclusive) and end (exclusive) word offsets of every passage.

    ``line_words`` holds each line's words; ``line_sentences`` groups the same words by sentence.
    """
    line_offsets = [0, *accumulate(map(len, line_words))]
    spans = {(0, line_offsets[-1])}
    for line_flags in (line_words, list(map(_COMMENT_LINE.match, lines))):
        for in_block, run in groupby(enumerate(line_flags), lambda item: bool(item[1])):
            if in_block:
                line_indices = [i for i, _ in run]
                spans.add(
                    (line_offsets[line_indices[0]], line_offsets[line_indices[-1] + 1])
                )
    sentence_offsets = set(chain(*spans))
    for offset, sentences in zip(line_offsets, line_sentences):
        sentence_offsets.update(
            offset + count for count in accumulate(map(len, sentences[:-1])) if count
        )
    # A line break may wrap a sentence or end it, so generate spans for both cases.
    for bounds in (
        line_offsets,
        sorted(sentence_offsets),
        sorted(sentence_offsets.union(line_offsets)),
    ):
        spans.update(pairwise(bounds))
    return np.array(list(spans)).T


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.75,
) -> DataFrame:
    """Detect the licence of each file in a DataFrame of ``doc_id``, ``path`` and ``text``.

    ``templates`` holds (licence identifier, text) pairs and defaults to common licences. Inverse
    document frequencies are computed over all files. Returns ``doc_id``, ``path`` and

    - ``license``: the identifier, or null if the file has no notice and no licence to inherit;
    - ``similarity``: the cosine similarity of the selected passage, at least ``threshold``;
    - ``origin``: 'notice', 'license_file' or 'inherited';
    - ``license_path``: the file that declares the licence.

    A file such as ``LICENSE`` or ``COPYING.txt`` applies to its directory and all subdirectories
    unless a deeper one overrides it. If it matches no template, its licence is 'NOASSERTION', which
    is also inherited. If a directory has several, the highest similarity wins, with ties broken by
    identifier.

    A null or empty text has no notice, and texts are never truncated. A null path inherits
    nothing, and empty or "." path segments are skipped. Every input row produces one output row,
    including duplicates and null ids. Other columns are ignored, and an empty input gives an empty
    result.
    """
    templates = get_standard_templates() if templates is None else templates
    if not templates or not 0 < threshold <= 1:
        raise ParameterError(
            "a scan needs templates, and a threshold above 0 and up to 1"
        )
    files = files.select("doc_id", "path", "text")
    with workspace(files.sparkSession) as persist_result:
        doc_freqs, num_docs = document_frequencies(
            files, lambda text: _buckets(plain_words(text)), _NUM_HASH_BUCKETS
        )
        matcher = TemplateMatcher(
            templates, 1 + np.log((1 + num_docs) / (1 + doc_freqs)), threshold
        )
        result_schema = "license string, similarity double"
        matches = with_result(files, matcher.best, result_schema, valid_text()).select(
            "doc_id",
            "path",
            "result.*",
            F.col("path").rlike(_LICENSE_FILE).alias("governs"),
        )
        return persist_result(_inherit_directory_licenses(materialize(matches).rows))


def _inherit_directory_licenses(matches: DataFrame) -> DataFrame:
    files = matches.selectExpr(
        "doc_id",
        "path",
        "governs",
        """filter(split(regexp_extract(path, '(?s)^(.*)/', 1), '/'), step -> step NOT IN ('', '.'))
            AS directory""",
        f"""if(governs OR license IS NOT NULL,
            struct(coalesce(license, '{UNRECOGNISED}') AS license, similarity, path),
            NULL) AS own""",
    )
    declared_licenses = (
        files.filter("governs")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.expr("min_by(own, struct(-coalesce(own.similarity, 0), own)) AS stated"))
    )
    # Resolve ancestors once per directory rather than once per file.
    directories = files.select("directory").dropna().distinct()
    depths = directories.selectExpr(
        "directory", "explode(sequence(0, size(directory))) AS depth"
    )
    ancestors = depths.withColumn("ancestor", F.expr("slice(directory, 1, depth)"))
    inherited_licenses = (
        skew_join(ancestors, declared_licenses, ["ancestor"])
        .groupBy("directory")
        .agg(F.expr("max_by(stated, depth) AS inherited"))
    )
    return skew_join(files, inherited_licenses, ["directory"], "left").selectExpr(
        "doc_id",
        "path",
        "coalesce(own, inherited).license AS license",
        "coalesce(own, inherited).similarity AS similarity",
        """CASE WHEN governs THEN 'license_file' WHEN own IS NOT NULL THEN 'notice'
            WHEN inherited IS NOT NULL THEN 'inherited' END AS origin""",
        "coalesce(own, inherited).path AS license_path",
    )
