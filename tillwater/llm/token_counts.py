"""Count tokens per document, to budget a training mix and find over-length documents."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwater.llm.batches import BATCH_BYTES, map_text_column
from tillwater.llm.encoding import broadcast_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` (excluding BOS/EOS tokens) in one scan with no shuffle.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` vocabulary. Texts are encoded in Arrow
    batches of about ``batch_bytes``, split at safe boundaries, and only lengths are returned to
    the JVM. Null or empty texts have zero bytes and tokens, and long texts are not truncated.
    Every input row produces an output row, regardless of its id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def compute_lengths(texts: pa.Array) -> list:
        return [pc.binary_length(texts), encoder.get().lengths(texts)]

    return map_text_column(
        docs, text, keep, compute_lengths, "n_bytes long, n_tokens long", batch_bytes
    )
