"""Language identification by compression.

Each language gets a dictionary of raw sample text.  A text is compressed
once with each dictionary, and the language whose dictionary gives the
smallest output is predicted.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"


def learn_dictionaries(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       pieces: int = 400, piece_chars: int = 2000,
                       dictionary_bytes: int = 110_000) -> dict[str, bytes]:
    """Raw sample text per language, most frequent language first.

    About ``pieces`` rows are drawn per language by a hash of key and text,
    and one stretch of at most ``piece_chars`` characters is taken from each,
    at a hashed place.  The driver so receives a bounded sample however many
    rows there are.  Rows without text or language are left out; repeated
    rows count once.  Without labelled rows the result is empty.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where(
        F.col("l").isNotNull() & (F.length("t") > 0))
    counts = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang_, n in counts.items() for x in (lang_, min(1.0, pieces / n))])
    drawn = F.xxhash64("k", "t")
    place = F.pmod(F.shiftright(drawn, 20), F.greatest(F.length("t") - piece_chars, F.lit(0)) + 1) + 1
    sample = (rows.where(F.pmod(drawn, F.lit(1_000_003)) < share[F.col("l")] * 1_000_003)
              .select("l", drawn.alias("h"), F.substr("t", place.cast("int"), F.lit(piece_chars)).alias("piece"))
              .distinct().collect())
    samples: dict[str, list[tuple[int, str]]] = {}
    for row in sample:
        samples.setdefault(row["l"], []).append((row["h"], row["piece"]))
    return {name: "\n".join(piece for _, piece in sorted(samples[name])).lower().encode()[:dictionary_bytes]
            for name in sorted(samples, key=lambda name: (-counts[name], name))}


def predict_language(text: Column, dictionaries: dict[str, bytes], level: int = 6, block_bytes: int = 8192) -> Column:
    """``struct<lang, score, margin>`` for a text column.

    ``lang`` is the language with the smallest compressed size; of equal
    sizes, the one named first in ``dictionaries``.  ``margin`` is how many
    bytes the runner-up needs beyond it, as a share of its own size.
    ``score`` is the probability of ``lang`` if compressed bytes are taken as
    code lengths.  Long texts are compressed in blocks, so that the
    dictionary counts in every part of them.  Null texts and texts without a
    letter are ``und`` with score and margin 0.
    """
    names = list(dictionaries)
    compressors: list[zstandard.ZstdCompressor] = []

    def sizes(data: bytes) -> list[int]:
        if not compressors:
            for sample in dictionaries.values():
                raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                raw.precompute_compress(level=level)
                compressors.append(zstandard.ZstdCompressor(
                    level=level, dict_data=raw, write_content_size=False, write_dict_id=False))
        blocks = [data[i:i + block_bytes] for i in range(0, len(data), block_bytes)]
        return [sum(len(c.compress(b)) for b in blocks) for c in compressors]

    def predict(value: str | None) -> tuple[str, float, float]:
        if not names or value is None or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0, 0.0
        found = sizes(value.lower().encode())
        best = min(found)
        rest = sorted(found)[1:]
        return (names[found.index(best)], 1 / sum(2.0 ** max(best - size, -1000) for size in found),
                (rest[0] - best) / best if rest else 1.0)

    @F.arrow_udf("struct<lang: string, score: double, margin: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        rows = [predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))],
            ["lang", "score", "margin"])

    return predicted(text)


def calibrate_margin(held_out: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                     lang: str = "lang", kept: float = 0.98) -> float:
    """The margin that the share ``kept`` of rightly predicted texts exceeds.

    It is taken from all labelled rows of ``held_out``, which the dictionaries
    don't come from.  Texts in languages without a dictionary mostly lie below it.
    Without such rows it is 0.
    """
    rows = held_out.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    found = rows.select(F.col(lang).alias("l"), predict_language(F.col(text), dictionaries).alias("p"))
    margin = found.where(F.col("l") == F.col("p.lang")).select(F.percentile_approx("p.margin", 1 - kept, 10_000)).first()[0]
    return margin or 0.0


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                    min_margin: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose language is identified, unchanged.

    Rejected are texts without a letter and texts for which the runner-up's
    margin is not above ``min_margin``: at 0, those that two dictionaries
    compress equally well.
    """
    found = predict_language(F.col(text), dictionaries)
    return docs.where(found["margin"] > min_margin)
