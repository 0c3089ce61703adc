"""Per-document token counts using a pretrained tokenizer."""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.llm.batches import select_texts
from scoreloom.llm.row_keys import row_key
from scoreloom.sources.files import SharedPath

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+\z|\s+(?!\S)|\s+"""

# The lookahead above overflows tiktoken's stack on very long runs of non-trailing whitespace.
_LONG_WHITESPACE_PATTERN = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")

_LENGTHS_SCHEMA = "doc_id long, tokens long"

Encoder = Callable[[str], list[int]]


def compute_token_lengths(
    docs: DataFrame, vocabulary: str | None = None, keyed: bool = False
) -> DataFrame:
    """Return `doc_id` and the full-text token count (`tokens`) for each row, including duplicates.

    `vocabulary` is any Spark-readable path to a `.tiktoken`, `.json` (tokenizers) or `.model` (SentencePiece) file.
    It defaults to `DEFAULT_VOCABULARY` in the local `TOKENIZER_DIR` directory. No special tokens are added, and
    special-token strings in the input are encoded as ordinary text. Null and empty texts have length 0.

    If `keyed` is set, `row_key` is included to distinguish duplicate rows from different texts with the same ID
    and length.
    """
    path = vocabulary or _default_vocabulary_path()
    load_encoder = _LOADERS.get(PurePosixPath(path).suffix)
    if load_encoder is None:
        raise ValueError(
            f"a vocabulary file must end in one of {', '.join(_LOADERS)}: {path}"
        )
    content = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(docs.sparkSession, path)
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(content.value)
        for batch in batches:
            lengths = [len(encode(text.as_py())) for text in batch["text"]]
            yield batch.set_column(1, "tokens", pa.array(lengths, pa.int64()))

    if keyed:
        return select_texts(docs, row_key(docs).alias("row_key")).mapInArrow(
            count_tokens, f"{_LENGTHS_SCHEMA}, row_key long"
        )
    return select_texts(docs).mapInArrow(count_tokens, _LENGTHS_SCHEMA)


def _default_vocabulary_path() -> str:
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass a vocabulary file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}"
        )
    return f"file://{os.path.abspath(tokenizer_dir)}/{DEFAULT_VOCABULARY}"


def _read_vocabulary(spark: SparkSession, path: str) -> bytes:
    file = SharedPath(spark, path)
    if file.stamp().length > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: over {MAX_VOCABULARY_BYTES} bytes"
        )
    return file.read_bytes()


def _load_tiktoken(content: bytes) -> Encoder:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        """Encode in chunks, splitting before the last character of each long whitespace run.

        The tokens are unchanged because `SPLIT_PATTERN` splits at the same positions.
        """
        boundaries = [
            0,
            *(
                match.end() - 1
                for match in _LONG_WHITESPACE_PATTERN.finditer(text)
                if match.end() < len(text)
            ),
            len(text),
        ]
        return sum(
            (
                encoding.encode_ordinary(text[start:end])
                for start, end in pairwise(boundaries)
            ),
            [],
        )

    return encode


def _load_tokenizer_json(content: bytes) -> Encoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Encoder:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content).encode


# Each loader imports its library lazily, so only the one in use needs to be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}
