"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from text excerpts. A text is compressed with every
dictionary, and the language with the smallest output is chosen, unless its margin over the runner-up is too small.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.columns import with_fields
from seriesflow.llm.tasks import as_strings, batch_column
from seriesflow.session import get_shuffle_partitions

UNDETERMINED = "und"
LETTER = r"\p{L}"
COMPRESSION_LEVEL = 5
# Languages differ at the syllable level, which zstandard's default minimum match length would miss.
MIN_MATCH_LENGTH = 4
# Compress in chunks. Otherwise a long text would mostly match itself, and only its start would affect the result.
PART_BYTES = 2048

_KEEP_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        per_language: int = 256,
        sample_rows: int = 50_000,
        excerpt_chars: int = 500,
    ) -> "LanguageModel":
        """Train on `text` and `lang`, skipping rows with a null language or no letters.

        The model is a bounded sample: one excerpt of `excerpt_chars` characters from each of at most
        `per_language` documents per language, capped at `sample_rows` in total and balanced across languages.
        A row hash selects the documents and excerpt offsets, so the result is independent of partitioning.
        Sampling runs in two stages, salted first, so no task receives all of a language's candidates.
        """
        row_hash = F.xxhash64("doc_id", "text")
        start = F.pmod(
            row_hash, F.greatest(F.length("text") - excerpt_chars, F.lit(1))
        ).cast("int")
        excerpt = F.substring("text", start + 1, excerpt_chars)
        valid_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
        salt = F.spark_partition_id() % get_shuffle_partitions(docs.sparkSession)
        candidates_df = valid_df.select(
            "lang", salt.alias("salt"), row_hash.alias("draw"), excerpt.alias("excerpt")
        )
        for partition_cols in (("lang", "salt"), ("lang",)):
            row_number = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy("draw")
            )
            candidates_df = candidates_df.withColumn("turn", row_number).filter(
                F.col("turn") <= per_language
            )
        sample_df = candidates_df.orderBy("turn", "lang").limit(sample_rows)

        excerpts = defaultdict(list)
        for language, text in sample_df.select("lang", "excerpt").collect():
            excerpts[language].append(_normalize_text(text))
        return cls(
            {language: b"".join(excerpts[language]) for language in sorted(excerpts)}
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add language prediction columns based on each row's full `text`.

        `lang_pred` is the language that compresses it best, with ties broken by name. `margin` is the fraction
        of bytes saved relative to the runner-up, or to compression without a dictionary if there is only one
        language. `score` maps the margin to the range 0 to 1, with 0.5 at `min_margin`. Below that threshold
        the prediction is `rejected` and `lang_accepted` is `und`; otherwise `lang_accepted` equals `lang_pred`.

        The result is `und` with a score of 0 if the text is null or has no letters, or if the model is empty.
        Rows are processed independently, so ids may be null or duplicated. Other columns are preserved unless
        an output column has the same name. Empty input gives empty output.
        """
        if min_margin <= 0:
            raise ValueError("min_margin must be positive")

        def make_batch_fn() -> Callable[[pa.Array], list[tuple]]:
            predict = self._guesser()

            def classify(text: str) -> tuple:
                language, margin = predict(text)
                is_rejected = margin < min_margin
                accepted_language = UNDETERMINED if is_rejected else language
                return (
                    language,
                    margin / (margin + min_margin),
                    margin,
                    is_rejected,
                    accepted_language,
                )

            return lambda texts: [classify(text) for text in as_strings(texts)]

        schema = "lang_pred string, score double, margin double, rejected boolean, lang_accepted string"
        return with_fields(
            docs, batch_column(docs.sparkSession, make_batch_fn, F.col("text"), schema)
        )

    def _guesser(self) -> Callable[[str], tuple[str, float]]:
        compressors = {
            language: _build_compressor(content)
            for language, content in self.dictionaries.items()
        }
        baseline_compressor = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        letter_pattern = regex.compile(LETTER)

        def predict(text: str) -> tuple[str, float]:
            if not compressors or not letter_pattern.search(text):
                return UNDETERMINED, 0.0
            data = _normalize_text(text)
            chunks = [
                data[start : start + PART_BYTES]
                for start in range(0, len(data), PART_BYTES)
            ]

            def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
                return sum(len(compressor.compress(chunk)) for chunk in chunks)

            (best_size, language), *others = sorted(
                (compressed_size(compressor), lang)
                for lang, compressor in compressors.items()
            )
            runner_up_size = (
                others[0][0] if others else compressed_size(baseline_compressor)
            )
            return language, max(0.0, 1 - best_size / runner_up_size)

        return predict


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode text, collapsing ASCII non-letters to single spaces as all languages share them."""
    return b" %s " % b" ".join(text.lower().encode().translate(_KEEP_LETTERS).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=len(content),
        dict_size=len(content),
        min_match=MIN_MATCH_LENGTH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
