"""Language identification by compression.

For each language, some known text becomes a raw-content dictionary of the zstandard
compressor. A text is encoded with every dictionary in turn; the language whose dictionary
gives the fewest bytes is the best guess, and a narrow margin over the next one means none.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskflow.llm.common import filter_texts, map_texts

UNKNOWN = "und"
NOT_DIGITS = re.compile(r"[^\W\d_]")
# Long texts are encoded in pieces of this many bytes, so that every piece leans on the dictionary.
PIECE_BYTES = 2048
LEVEL = 6
# The hashes of a language's texts are sampled in this many parts first.
SAMPLE_PARTS = 64
# The best code must be shorter than the next best by this share of the latter. Measured against
# the code, not the text, as repetitive texts have short codes. Of held-out texts in four languages
# this accepts about 99 %, and 3 to 6 % when their own language has no dictionary.
MIN_MARGIN = 0.04


def learn_dictionaries(
    labelled: DataFrame, max_bytes: int = 200_000, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, bytes]:
    """A dictionary for each language from a bounded sample of labelled texts.

    Takes whole texts in the order of their hashes until a language has ``max_bytes`` bytes. Longer
    texts are left out, so that none fills a dictionary alone, and copies count once. Rows with a
    null or empty text or a null language teach nothing. Languages come in descending order of their
    number of labelled texts, which decides between equally good ones.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.octet_length(text_col).alias("size"))
    known = known.filter(f"lang is not null and size between 1 and {max_bytes // 10}").withColumn("order", F.xxhash64("text"))
    # Only hashes are shuffled to find the sample; its texts are looked up afterwards. Each part of a
    # language gives as much as the whole language may take, so that no task sorts all of it.
    parts, before = Window.partitionBy("lang", F.pmod("order", F.lit(SAMPLE_PARTS))), F.sum("size")
    first = known.select("lang", "order", "size").distinct().withColumn("before", before.over(parts.orderBy("order", "size")))
    language = Window.partitionBy("lang").orderBy("order", "size")
    chosen = first.filter(F.col("before") <= max_bytes).withColumn("before", before.over(language)).filter(F.col("before") <= max_bytes)
    rows = known.join(F.broadcast(chosen), ["lang", "order", "size"]).select("lang", "order", "text").distinct().collect()
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    found: dict[str, list[str]] = {row["lang"]: [] for row in frequent}
    for row in sorted(rows, key=lambda r: (r["order"], r["text"])):
        found[row["lang"]].append(row["text"])
    return {lang: "\n".join(parts).lower().encode() for lang, parts in found.items()}


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as ½ or Ⅷ are numbers."""
    return any(found[0].isalpha() for found in NOT_DIGITS.finditer(text))


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        import zstandard

        self.coders = []
        for lang, content in dictionaries.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            coder = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
            self.coders.append((lang, coder.compress))

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin): score is the share of the best among the likelihoods
        that the code lengths imply, margin the share of bytes saved over the next best.
        """
        if not text or not self.coders or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        data = text.lower().encode()
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [(sum(len(compress(p)) for p in pieces), lang) for lang, compress in self.coders]
        sizes.sort(key=lambda size: size[0])
        best = sizes[0][0]
        score = 1 / sum(2.0 ** -min(8 * (size - best), 1000) for size, _ in sizes)
        margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], score, margin


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The most likely language of every whole text.

    Returns doc_id, lang_pred (``und`` for a null text or one without letters), score (0 to 1),
    and accepted: false for ``und`` and where the margin is under ``min_margin``. Equally good
    languages go in the order of ``dictionaries``. Null and repeated ids are passed on; other columns,
    also a column with the language, are ignored.
    """

    def prepare():
        classify = CompressionClassifier(dictionaries).classify

        def work(ids: pa.Array, texts: list[str | None]) -> dict:
            langs, scores, margins = zip(*map(classify, texts), strict=True)
            accepted = [lang != UNKNOWN and margin >= min_margin for lang, margin in zip(langs, margins, strict=True)]
            return {"doc_id": ids, "lang_pred": pa.array(langs), "score": pa.array(scores), "accepted": pa.array(accepted)}

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, f"doc_id {kind}, lang_pred string, score double, accepted boolean", prepare)


def with_known_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN, text_col: str = "text"
) -> DataFrame:
    """The documents whose language is clear, all columns unchanged; null texts go."""

    def prepare():
        classify = CompressionClassifier(dictionaries).classify

        def clear(text: str | None) -> bool:
            lang, _, margin = classify(text)
            return lang != UNKNOWN and margin >= min_margin

        return lambda texts: [clear(t) for t in texts]

    return filter_texts(docs, text_col, prepare)


def held_out(id_col: str | Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether a document belongs to the fold kept for measuring accuracy."""
    number = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(number.cast("string")) % folds == fold, F.lit(False))
