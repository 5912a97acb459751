"""Detect and redact personal data (PII) with a conditional random field (CRF) over word shapes.

Regex patterns detect the standard formats. The tagger learns other formats and entity types from a small training
set and adds its predictions to the regex matches. Each line is tokenized into runs of letters, digits or a single
punctuation character. The only features are the shapes of a token and its neighbors, so the model does not memorize
personal data and is language-independent.
"""

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweir.llm.columns import or_empty
from riskweir.llm.crf import LinearChainCRF, fit_crf
from riskweir.llm.joins import stage_rows
from riskweir.llm.personal_patterns import (
    PATTERN_KINDS,
    Span,
    is_plausible,
    pattern_spans,
)
from riskweir.llm.tokens import (
    CHAR_CLASS_BYTE_TABLE,
    BYTE_CLASSES,
    Tokens,
    apply_text_udf,
)

# A token's outline (coarse shape) encodes its character class and whether it is directly adjacent to each neighbor.
# Its full shape also includes its capped length.
_OUTLINES = 128 * 4
_LONGEST_NUMBER = 20
_LONGEST_OTHER = 4
_SHAPES = _OUTLINES * (_LONGEST_NUMBER + 1)
_CONTEXT_RADIUS = 2
_FEATURES = _SHAPES * (2 * _CONTEXT_RADIUS + 1) + _OUTLINES + 1

_INVALID_LABEL_SCORE = -100.0
_EXCERPT_LENGTH = 120
_LONG_NUMBER_PATTERN = r"[0-9](?:\W{0,2}[0-9]){6,}"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_LABELS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_SPANS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside, and 2k + 1 and 2k + 2 begin and continue a span of ``kinds[k]``."""

    kinds: tuple[str, ...]
    chain: LinearChainCRF

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans predicted by the CRF alone for each text, excluding those that fail ``is_plausible``."""
        tokens = Tokens(texts, CHAR_CLASS_BYTE_TABLE)
        line_bounds = _line_bounds(tokens)
        labels = self.chain.decode(_extract_features(tokens), np.diff(line_bounds))
        kind_ids = (labels - 1) // 2
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[1:-1] = (labels[1:] % 2 == 0) & (kind_ids[1:] == kind_ids[:-1])
        is_continuation[line_bounds] = False
        first_tokens, last_tokens = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (is_continuation[:-1], is_continuation[1:])
        )
        doc_indices = np.searchsorted(tokens.bounds, first_tokens, side="right") - 1
        starts, ends = _to_code_point_offsets(
            tokens, doc_indices, tokens.starts[first_tokens], tokens.ends[last_tokens]
        )
        spans = [[] for _ in range(len(texts))]
        text_by_doc = {
            doc_idx: texts[doc_idx].as_py() for doc_idx in np.unique(doc_indices)
        }
        for doc_idx, kind_id, start, end in zip(
            doc_indices, kind_ids[first_tokens], starts.tolist(), ends.tolist()
        ):
            if is_plausible(self.kinds[kind_id], text_by_doc[doc_idx][start:end]):
                spans[doc_idx].append(Span(self.kinds[kind_id], start, end))
        return spans

    def spans(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(self._with_patterns, texts.to_pylist(), self.tag(texts)), _SPANS_TYPE
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), self.spans(texts).to_pylist()), pa.string()
        )

    def _with_patterns(
        self, text: str, predicted_spans: list[Span]
    ) -> list[tuple[str, int, int, bool]]:
        regex_spans = sorted(pattern_spans(text), key=lambda span: span.start)
        starts = [span.start for span in regex_spans]
        running_max_ends = [0, *accumulate((span.end for span in regex_spans), max)]
        extra_spans = [
            span
            for span in predicted_spans
            if span.end > running_max_ends[bisect_right(starts, span.start)]
        ]
        all_spans = [(*span, True) for span in regex_spans] + [
            (*span, False) for span in extra_spans
        ]
        return sorted(all_spans, key=lambda span: (self.kinds.index(span[0]), span[1:]))


def pattern_examples(
    docs: DataFrame, *, max_docs: int = 4000, text_col: str = "text"
) -> DataFrame:
    """Build a seed training set of short, regex-labeled excerpts from up to ``max_docs`` randomly sampled documents.

    Each excerpt contains the words around the first digit or ``@``. One in ten documents with neither contributes its
    opening words. Excerpts with a long number that no pattern matches are dropped, since it could be unlabeled PII.
    """
    sample_hash = F.xxhash64(text_col)
    text = _valid_utf8_text(text_col)
    hash_cutoff = (
        docs.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_docs)
        .agg(F.max("draw"))
        .first()[0]
    )
    sampled = docs.filter(sample_hash <= F.lit(hash_cutoff)).select(
        text.alias("text"),
        F.regexp_instr(text, F.lit("[0-9@]")).alias("sign"),
        sample_hash.alias("draw"),
    )
    raw_excerpt = F.expr(
        f"substring(concat(' ', text, ' '), greatest(sign - {_EXCERPT_LENGTH // 3}, 1), {_EXCERPT_LENGTH})"
    )
    trimmed_excerpt = F.regexp_replace(raw_excerpt, r"\A\S*|\S*\z", "")
    excerpts = (
        sampled.filter("sign > 0 OR draw % 10 = 0")
        .select(trimmed_excerpt.alias("text"))
        .distinct()
    )

    def label_excerpts(texts: pa.Array) -> pa.Array:
        return pa.array(map(_find_pattern_spans, texts.to_pylist()), _LABELS_TYPE)

    return excerpts.withColumn(
        "spans", apply_text_udf(label_excerpts, _LABELS_TYPE, "text")
    ).filter("spans IS NOT NULL")


def fit_tagger(
    examples: DataFrame, *, ridge: float = 0.1, max_bytes: int = 2_000_000
) -> Tagger:
    """Train a tagger on ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``) with code point offsets.

    Unlabeled text is treated as non-PII, so include ordinary numbers and codes as negative examples. A token whose
    outline appears in no labeled span is never tagged. Training runs on the driver and rejects input with more than
    ``max_bytes`` of text. Null spans are ignored, and later spans take precedence where they overlap. With no
    examples, the model predicts no spans.
    """
    cleaned_examples = examples.select(_valid_utf8_text("text").alias("text"), "spans")
    with stage_rows(cleaned_examples, bytes=F.sum(F.octet_length("text"))) as staged:
        if staged.count + (staged.metrics["bytes"] or 0) > max_bytes:
            raise ValueError(
                f"the examples have more than {max_bytes} bytes; pass a sample of them"
            )
        table = staged.rows.toArrow().sort_by("text")
    annotations = [
        (doc_idx, Span(*fields))
        for doc_idx, spans in enumerate(table["spans"].to_pylist())
        for span in spans or ()
        if span and None not in (fields := [span[name] for name in Span._fields])
    ]
    kinds = (
        *PATTERN_KINDS,
        *sorted({span.kind for _, span in annotations} - set(PATTERN_KINDS)),
    )
    tokens = Tokens(table["text"].combine_chunks(), CHAR_CLASS_BYTE_TABLE)
    features = _extract_features(tokens)
    labels = _encode_bio_labels(tokens, annotations, kinds)
    crf = fit_crf(
        features,
        np.diff(_line_bounds(tokens)),
        labels,
        (_FEATURES, 2 * len(kinds) + 1),
        ridge,
    )
    # Unseen features have zero weight, so without a penalty an unseen token would be absorbed into a surrounding span.
    unseen_outlines = np.setdiff1d(1 + np.arange(_OUTLINES), features[1, labels > 0])
    crf.weights[unseen_outlines, 1:] = _INVALID_LABEL_SCORE
    return Tagger(kinds, crf)


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points, ``end`` is exclusive, and ``by_pattern`` marks regex matches. The result includes all
    regex matches, plus predicted spans not contained in any of them. Spans are sorted by kind (email, ip, card, phone,
    then learned kinds by name) and then by start. Null text has no spans. Every document is scanned in full. An
    existing ``spans`` column is overwritten, and all other columns are preserved.
    """
    return docs.withColumn(
        "spans", apply_text_udf(tagger.spans, _SPANS_TYPE, _valid_utf8_text(text_col))
    )


def redact_personal_data(
    docs: DataFrame, tagger: Tagger, *, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""
    redacted = apply_text_udf(tagger.redacted, pa.string(), _valid_utf8_text(text_col))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted))


def _valid_utf8_text(text_col: str) -> Column:
    return F.make_valid_utf8(or_empty(text_col))


def _find_pattern_spans(text: str) -> list[tuple[str, int, int]] | None:
    spans = pattern_spans(text)
    for number_match in re.finditer(_LONG_NUMBER_PATTERN, text):
        if not any(
            span.start <= number_match.start() and number_match.end() <= span.end
            for span in spans
        ):
            return None
    return list(map(tuple, spans))


def _line_bounds(tokens: Tokens) -> np.ndarray:
    """Return the starting token offset of each line, followed by the total token count."""
    return np.searchsorted(tokens.starts, np.flatnonzero(tokens.data == ord("\n")))


def _extract_features(tokens: Tokens) -> np.ndarray:
    """Return each token's feature IDs: a bias term, its outline, and the shapes in its same-line context window."""
    char_classes = BYTE_CLASSES[tokens.data[tokens.starts]].astype(np.intp)
    outlines = (
        4 * char_classes
        + 2 * (tokens.classes[tokens.starts - 1] != 0)
        + (tokens.classes[tokens.ends] != 0)
    )
    max_lengths = np.where(char_classes == ord("9"), _LONGEST_NUMBER, _LONGEST_OTHER)
    shapes = outlines + _OUTLINES * np.minimum(tokens.ends - tokens.starts, max_lengths)
    # Pad between lines with shape 0 so context windows do not cross line boundaries.
    line_lengths = np.diff(_line_bounds(tokens))
    positions = np.arange(len(tokens)) + _CONTEXT_RADIUS * np.repeat(
        np.arange(len(line_lengths)), line_lengths
    )
    padded_shapes = np.zeros(
        len(tokens) + _CONTEXT_RADIUS * (len(line_lengths) + 1), np.intp
    )
    padded_shapes[positions + _CONTEXT_RADIUS] = shapes
    context_features = [
        padded_shapes[offset:][positions] + (1 + _OUTLINES + offset * _SHAPES)
        for offset in range(2 * _CONTEXT_RADIUS + 1)
    ]
    return np.stack([np.zeros_like(outlines), 1 + outlines, *context_features])


def _to_code_point_offsets(
    tokens: Tokens, doc_indices: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets in ``tokens.data`` to code point offsets relative to each document."""
    continuation_positions = np.flatnonzero(tokens.data >> 6 == 0b10)
    doc_starts = (
        tokens.offsets - np.searchsorted(continuation_positions, tokens.offsets)
    )[doc_indices]
    return [
        offsets - np.searchsorted(continuation_positions, offsets) - doc_starts
        for offsets in byte_offsets
    ]


def _encode_bio_labels(
    tokens: Tokens, annotations: list[tuple[int, Span]], kinds: tuple[str, ...]
) -> np.ndarray:
    doc_indices = np.repeat(np.arange(len(tokens.counts)), tokens.counts)
    starts, ends = _to_code_point_offsets(
        tokens, doc_indices, tokens.starts, tokens.ends
    )
    labels = np.zeros(len(tokens), np.intp)
    for doc_idx, span in annotations:
        doc_tokens = np.arange(tokens.bounds[doc_idx], tokens.bounds[doc_idx + 1])
        span_tokens = doc_tokens[
            (starts[doc_tokens] < span.end) & (ends[doc_tokens] > span.start)
        ]
        labels[span_tokens] = 2 * kinds.index(span.kind) + 2
        labels[span_tokens[:1]] -= 1
    return labels


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
