"""Language identification: predict the language whose model compresses the text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm.arrays import slice_by_bytes, byte_view
from cohortline.llm.context_trees import MAX_ORDER, ContextTree, extract_byte_ngrams
from cohortline.llm.corpus import to_utf8_bytes
from cohortline.llm.tasks import Batches, call_on_batches, map_batches
from cohortline.llm.training import validate_language_count, sample_by_class
from cohortline.sources.scratch import scratch_scope

UNDETERMINED = "und"

_CHUNK_BYTES = 2**20


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a Unicode letter, or false if it is null."""
    return F.coalesce(F.regexp(text, F.lit(r"\p{L}")), F.lit(False))


@dataclass(frozen=True)
class LanguageIdentifier:
    """One context tree per language, predicting each byte from up to ``order`` preceding bytes."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_bytes: int = 2**23,
        max_total_bytes: int = 2**26,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, sampling about ``max_bytes`` of full texts per language.

        If the total would exceed ``max_total_bytes``, that budget is split equally instead, so the
        model each task loads stays small for any number of languages. Each language contributes at
        least one text. Rows missing a language or text are ignored, and duplicate texts count once.
        N-grams are counted on the executors; only the counts are collected to the driver.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 0 and {MAX_ORDER}")

        def count_ngrams(batches: Batches) -> Batches:
            for batch in batches:
                for language in batch["label"].unique():
                    texts = batch["text"].filter(pc.equal(batch["label"], language))
                    for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
                        ngrams = extract_byte_ngrams(*byte_view(texts[chunk]), order)
                        ngrams, counts = np.unique(ngrams, return_counts=True)
                        label = pa.repeat(language, len(ngrams))
                        yield pa.record_batch(
                            {"label": label, "gram": ngrams, "n": counts}
                        )

        texts = docs.select(
            F.col("lang").cast("string").alias("label"),
            to_utf8_bytes("text").alias("text"),
        )
        budget = min(
            max_bytes, max_total_bytes // max(validate_language_count(docs), 1)
        )
        with scratch_scope():
            sample = sample_by_class(
                texts.dropna(), "text", F.length("text"), budget
            ).distinct()
            counts = map_batches(
                sample, count_ngrams, "label string, gram long, n long"
            )
            counts = (
                counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
            )
        trees = {}
        for language in sorted(counts["label"].unique().to_pylist()):
            subset = counts.filter(pc.field("label") == language)
            trees[language] = ContextTree(
                subset["gram"].to_numpy(), subset["n"].to_numpy(), order
            )
        return cls(trees, order)

    def identify(self, text: Column | str) -> Column:
        """Classify the full text, returning a struct of ``lang``, ``score`` and ``bits_per_byte``.

        The score is the posterior probability under a uniform prior over the trained languages.
        Ties are broken alphabetically. If the text is null or has no letters, or the model is
        empty, the result is ``und`` with a score of 0 and null ``bits_per_byte``. This is a column
        expression, so rows and other columns are unaffected.
        """
        text_bytes = F.when(has_letter(text), to_utf8_bytes(text)).otherwise(F.lit(b""))
        schema = "lang string, score double, bits_per_byte double"
        return call_on_batches(self._identify, schema, text_bytes)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits per text and language, scoring each distinct n-gram once."""
        bits = np.zeros((len(texts), len(self.trees)))
        for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
            data, offsets = byte_view(texts[chunk])
            ngrams = pa.array(
                extract_byte_ngrams(data, offsets, self.order)
            ).dictionary_encode()
            vocab = ngrams.dictionary.to_numpy()
            indices = ngrams.indices.to_numpy().astype(np.intp)
            non_empty = np.flatnonzero(np.diff(offsets))
            for column, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(vocab)[indices]
                bits[chunk.start + non_empty, column] = np.add.reduceat(
                    costs, offsets[non_empty]
                )
        return bits

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        sizes = np.diff(byte_view(texts)[1])
        is_valid = (sizes > 0) & bool(self.trees)
        best, scores, rates = np.full(len(texts), len(self.trees)), *np.zeros(
            (2, len(texts))
        )
        if is_valid.any():
            bits = self.code_lengths(texts)[is_valid]
            best[is_valid], rates[is_valid] = (
                bits.argmin(axis=1),
                bits.min(axis=1) / sizes[is_valid],
            )
            scores[is_valid] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(
                axis=1
            )
        languages = pa.array([*self.trees, UNDETERMINED]).take(best)
        fields = [languages, scores, pa.array(rates, mask=~is_valid)]
        return pa.StructArray.from_arrays(
            fields, names=["lang", "score", "bits_per_byte"]
        )
