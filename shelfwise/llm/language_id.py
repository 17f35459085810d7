"""Language of a text by compression.

Text in a language compresses best next to other text in that language. Each
language has a zstandard dictionary made of plain text samples; a text is
encoded with each, and the smallest result names the language. Where two
results are about equal the text is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import as_bytes, pieces
from shelfwise.llm.worker_cache import stage_cache

BLOCK_BYTES = 2 << 10
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 300
LEAST_MARGIN = 0.005
SHORT_BYTES = 64
UNKNOWN = "und"
# ASCII bytes that aren't letters carry no language
_BLANK = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def _letters(text: bytes | None) -> bytes:
    """The words of a text in lower case, without digits and punctuation; empty if it has no letters."""
    spaced = np.frombuffer(b" " + (text or b"").decode(errors="replace").lower().encode().translate(_BLANK), np.uint8)
    # one blank between words; splitting a very long text would make millions of objects
    plain = spaced[1:][(spaced[1:] != 32) | (spaced[:-1] != 32)].tobytes().rstrip(b" ")
    if not plain or not (any(97 <= b <= 122 for b in plain[:64]) or any(map(str.isalpha, plain.decode()))):
        return b""
    return plain


def learn_languages(docs: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from about ``texts`` extracts of ``chars`` characters each.

    Rows without a language or text teach nothing. Extracts are chosen and
    placed by a hash of the text, so reruns agree. A dictionary holds all of its
    extracts: about ``texts * chars`` characters, of up to four bytes each;
    languages are a short list.
    """
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text")
    share = {r.lang: min(1.0, texts / r.n) for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return {}
    limits = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    spread = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - chars + 1, F.lit(1)))
    sample = (labelled.where(drawn < limits[F.col("lang")])
              .select("lang", F.xxhash64("text", F.lit(2)).alias("place"),
                      F.substring("text", spread.cast("int") + 1, F.lit(chars)).alias("text")).distinct().collect())
    found: dict[str, list[bytes]] = {}
    for row in sorted(sample):
        found.setdefault(row.lang, []).append(_letters(row.text.encode()))
    return {lang: b" ".join(x) for lang, x in sorted(found.items()) if any(x)}


@stage_cache(maxsize=2)
def _compressors(languages: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for _, sample in languages:
        # tables with a place for every byte of the sample, so that all of it is found
        log = max(16, (len(sample) + BLOCK_BYTES).bit_length())
        # matches of three bytes count: languages differ in syllables as much as in words
        how = zstandard.ZstdCompressionParameters(
            window_log=max(18, log), hash_log=log, chain_log=log, search_log=3, min_match=3, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False, write_dict_id=False)
        d = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=how)
        out.append(zstandard.ZstdCompressor(dict_data=d, compression_params=how))
    return out


def _identify(texts: pa.Array, languages: tuple[tuple[str, bytes], ...], margin: float) -> pa.Array:
    names, scores, accepted = [], [], []
    tools = [x.compress for x in _compressors(languages)]
    for text in (x for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"])) for x in as_bytes(part.column("text"))):
        plain = _letters(text)
        if not plain or not tools:
            names.append(UNKNOWN)
            scores.append(0.0)
            accepted.append(False)
            continue
        blocks = [plain[i:i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
        sizes = np.array([sum(len(shrink(b)) for b in blocks) for shrink in tools], float)
        best = int(sizes.argmin())
        names.append(languages[best][0])
        scores.append(float(1 / np.exp2(np.maximum(-(sizes - sizes[best]), -60)).sum()))
        gap = np.delete(sizes, best).min() - sizes[best] if len(sizes) > 1 else np.inf
        accepted.append(bool(len(plain) < SHORT_BYTES or gap >= margin * sizes[best]))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                       pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])


def language(text: Column | str, languages: dict[str, bytes], margin: float = LEAST_MARGIN) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for a text column.

    A missing text, or one without letters, is ``und``, with score 0 and not
    accepted. A text is also not accepted when the second smallest encoding is
    within ``margin`` of the smallest, unless it is so short (under 64 bytes)
    that a byte more or less decides; then its best guess stands. Of equal
    encodings the first language by name wins.
    """
    known = tuple(sorted(languages.items()))
    return F.arrow_udf(lambda x: _identify(x, known, margin), "lang string, score double, accepted boolean")(text)
