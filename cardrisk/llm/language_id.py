"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For each
language a Zstandard raw-content dictionary is filled with passages of sampled
texts; a text gets the language whose dictionary leaves it smallest, and is
rejected when the runner-up comes too close.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.batches import judge_texts

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_PREDICTED = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def language_dictionaries(docs: DataFrame, learn: Column | None = None, texts_per_language: int = 400, dictionary_bytes: int = 100_000) -> dict[str, bytes]:
    """Raw-content dictionaries by language, from ``docs`` (doc_id, text, lang).

    ``learn`` says which rows may be learned from.  Of each language the
    ``texts_per_language`` ids with the smallest hash are used, and each gives
    an equal share of ``dictionary_bytes``; so what reaches the driver is
    bounded, whatever one language's share of the rows.  Of rows that share an
    id and a language one gives its text.
    """
    usable = F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
    if learn is not None:
        usable &= learn
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    slot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(256))
    # First within 256 slots of each language, so that no task sees more than a bounded part of a common one.
    chosen = docs.where(usable).select("doc_id", "lang", slot.alias("slot"))
    for groups in (["lang", "slot"], ["lang"]):
        rank = F.dense_rank().over(Window.partitionBy(*groups).orderBy(*order))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= texts_per_language).distinct()
    share = max(1, dictionary_bytes // texts_per_language)
    length = F.length("text")
    # A passage from the middle; beginnings are often titles.
    passage = F.substring("text", F.greatest(F.lit(1), (length / 2 - share / 2).cast("int")), F.lit(share))
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang", "rank")), ["doc_id", "lang"])
    rows = texts.groupBy("lang", "rank").agg(F.min(passage).alias("passage")).where("passage is not null").collect()
    parts: dict[str, list[tuple[int, str]]] = {}
    for row in rows:
        parts.setdefault(row.lang, []).append((row.rank, row.passage))
    return {lang: "\n".join(p for _, p in sorted(found)).lower().encode() for lang, found in sorted(parts.items()) if any(_LETTER.search(p) for _, p in found)}


def language_of(text: Column, dictionaries: dict[str, bytes], least_margin: float = 0.005, chunk_chars: int = 1500, level: int = 5) -> Column:
    """The likeliest language of each whole text, as a struct of lang_pred, score and rejected.

    The score is the runner-up's share of both compressed sizes (0.5 to 1).  A
    text is rejected when it is missing or has no letter (lang_pred is then
    ``und`` and the score 0) or when the two smallest sizes differ by less than
    ``least_margin`` of the larger.  Equal sizes go to the first language in
    alphabetical order.  Long texts are compressed in chunks, so that their own
    words don't replace the dictionary.
    """

    def make() -> Callable[[bytes | None], dict]:
        import zstandard

        compressors = []
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            compressors.append((lang, zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False, write_dict_id=False).compress))

        def predict(raw: bytes | None) -> dict:
            text = (raw or b"").decode()
            if not compressors or not _LETTER.search(text):
                return {"lang_pred": UNDETERMINED, "score": 0.0, "rejected": True}
            text = text.lower()
            chunks = [text[at : at + chunk_chars].encode() for at in range(0, len(text), chunk_chars)]
            sizes = sorted((sum(len(compress(c)) for c in chunks), lang) for lang, compress in compressors)
            least, lang = sizes[0]
            second = sizes[1][0] if len(sizes) > 1 else 2 * least
            return {"lang_pred": lang, "score": second / (least + second), "rejected": second - least < least_margin * second}

        return predict

    return judge_texts(text, make, _PREDICTED)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], **settings) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every row of ``docs`` (doc_id, text); see :func:`language_of`."""
    return docs.select(F.col("doc_id").cast("long"), language_of(F.col("text"), dictionaries, **settings).alias("found")).select("doc_id", "found.*")
