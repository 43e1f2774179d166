"""Filter out text whose compression ratio is outside the expected range for prose.

Repeated words, templates and symbol runs compress far better than prose, and encoded or random data
far worse. Short texts compress worse than long ones, so thresholds depend on length. Fixed-size chunks
are also checked, since a repetitive half and a random half can average out to a normal ratio.

Keyword lists and decorated spam interleave the two more finely: varied words mask the repeated separators
between them. To catch these, a second ratio is computed with only the separators compressed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    listed,
    factorize_pairs,
    segment_sums,
)
from tillhouse.llm.batches import sanitize_text, with_arrow_columns
from tillhouse.llm.words import TokenizedTexts, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# (length in bytes, min ratio, max ratio) accepted as prose, where ratio = compressed size / uncompressed size.
# The minimum is at least a tenth below that of formulaic prose, such as English software licences.
COMPRESSION_RATIO_BANDS = (
    (128, 0.45, 1.10),
    (256, 0.43, 0.95),
    (512, 0.40, 0.82),
    (1024, 0.37, 0.74),
    (2048, 0.33, 0.69),
    (8192, 0.30, 0.64),
    (32768, 0.27, 0.60),
    (131072, 0.24, 0.58),
)

# (length in bytes, min ratio) accepted when only the separators are compressed. Prose stays above 0.9.
MIN_SEPARATOR_RATIOS = (
    (128, 0.94),
    (256, 0.91),
    (512, 0.88),
    (2048, 0.85),
    (8192, 0.84),
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_PUNCTUATION = bytes(chr(byte) in punctuation for byte in range(256))
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, compression_ratio double, separator_ratio double, "
    "n_chunks bigint, n_odd_chunks bigint"
)

Compressor = Callable[[bytes], bytes]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Length-dependent ones are interpolated between listed lengths and clamped outside them.

    A band's minimum ratio applies per character, because the extra bytes of multi-byte scripts such as
    Cyrillic compress well even when no text is repeated.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = COMPRESSION_RATIO_BANDS
    separator_floors: tuple[tuple[int, float], ...] = MIN_SEPARATOR_RATIOS
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_percent: int = 50


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics for each full text, a `kept` flag, and the rejection `reason`, if any. Does not shuffle.

    `word_chars` counts code points in words, `n_symbols` counts `SYMBOLS`, `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by an 8-gram that occurs more than
    once in the text. `base_failed` is true if there are too few words or too many repeated words.

    Null and empty texts get 0 for every metric and are rejected as too short. A value equal to a threshold passes.
    Preserves all rows, including duplicates, and overwrites existing columns with the same names.
    """
    return with_arrow_columns(
        docs_df,
        lambda texts: _evaluate_batch(texts, rules),
        _METRICS_SCHEMA,
        sanitize_text(text_col),
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`. Input columns are unchanged, even if named like a metric."""
    nested_df = docs_df.select(
        col(text_col).alias("text"), struct("*").alias("document")
    )
    return evaluate_quality(nested_df, rules).where("kept").select("document.*")


def _evaluate_batch(texts: pa.Array, rules: QualityRules) -> list:
    words = split_words(texts)
    data, offsets = get_bytes_and_offsets(texts)
    raw_texts = listed(texts.cast(pa.large_binary()))
    sizes = np.diff(offsets)
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    ratios = np.array(
        [len(compress(text)) / len(text) if text else 0.0 for text in raw_texts]
    )
    chunk_counts, outlier_counts = _count_chunks(raw_texts, compress, rules)
    repeat_counts = _count_repeated_words(words)
    separator_ratios = _separator_ratios(data, offsets, compress)
    min_ratios, max_ratios = _interpolate_limits(rules.bands, sizes)
    (min_separator_ratios,) = _interpolate_limits(rules.separator_floors, sizes)
    violations = {
        "too_short": words.lengths < rules.min_words,
        "repeated_words": 100 * repeat_counts
        > rules.max_repeat_percent * words.lengths,
        "repetitive": ratios
        < min_ratios * (pc.utf8_length(texts).to_numpy() / sizes.clip(min=1)),
        "incompressible": ratios > max_ratios,
        "odd_chunks": 100 * outlier_counts > rules.max_odd_chunk_percent * chunk_counts,
        "repetitive_separators": separator_ratios < min_separator_ratios,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    return [
        words.lengths,
        segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
        ),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)),
        [_count_duplicate_lines(text) for text in raw_texts],
        repeat_counts,
        violations["too_short"] | violations["repeated_words"],
        reasons == "",
        [reason or None for reason in reasons.tolist()],
        ratios,
        separator_ratios,
        chunk_counts,
        outlier_counts,
    ]


def _interpolate_limits(
    table: tuple[tuple, ...], sizes: np.ndarray | int
) -> list[np.ndarray]:
    """Interpolate each threshold column of a length-indexed table at the given sizes, on a log-length scale."""
    lengths, *columns = zip(*table)
    return [
        np.interp(np.log(np.maximum(sizes, 1)), np.log(lengths), column)
        for column in columns
    ]


def _separator_ratios(
    data: np.ndarray, offsets: np.ndarray, compress: Compressor
) -> np.ndarray:
    """Return each text's compression ratio when only ASCII punctuation and adjacent spaces are compressed."""
    is_punct = np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
    # One flag per byte boundary. Clear the boundaries between texts so that adjacency doesn't cross them.
    borders_punct = np.r_[is_punct, False] | np.r_[False, is_punct]
    borders_punct[offsets] = False
    positions = np.flatnonzero(
        is_punct | ((data == ord(" ")) & (borders_punct[:-1] | borders_punct[1:]))
    )
    separators = listed(
        to_binary_array(data[positions], np.searchsorted(positions, offsets))
    )
    sizes = np.diff(offsets)
    bytes_saved = np.array(
        [len(part) - len(compress(part)) for part in separators]
    ).clip(min=0)
    return (sizes - bytes_saved) / sizes.clip(min=1)


def _count_chunks(
    raw_texts: list[bytes], compress: Compressor, rules: QualityRules
) -> np.ndarray:
    """Count each text's chunks and compression-ratio outliers. The last chunk may overlap to stay full-size."""
    size = rules.chunk_bytes
    min_ratio, max_ratio = map(float, _interpolate_limits(rules.bands, size))

    def is_outlier(chunk: bytes) -> bool:
        num_chars = (
            size if chunk.isascii() else len(chunk.translate(None, _CONTINUATION_BYTES))
        )
        return not min_ratio * num_chars <= len(compress(chunk)) <= max_ratio * size

    counts = []
    for text in raw_texts:
        starts = (
            [*range(0, len(text) - size, size), len(text) - size]
            if len(text) > size
            else []
        )
        counts.append(
            (
                len(starts),
                sum(is_outlier(text[start : start + size]) for start in starts),
            )
        )
    return np.array(counts).T


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words in repeated n-grams, using exact ids (no hashing) built from pairs of shorter n-grams."""
    ngram_ids, width = words.codes, 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ngram_ids = factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    starts = np.flatnonzero(words.owners[: len(ngram_ids)] == words.owners[width - 1 :])
    doc_ngram_ids = factorize_pairs(words.owners[starts], ngram_ids[starts])
    repeat_starts = starts[np.bincount(doc_ngram_ids)[doc_ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(width):
        is_covered[repeat_starts + offset] = True
    return segment_sums(is_covered, words.offsets)
