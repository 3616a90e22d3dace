"""Serializable wrappers for pretrained tokenizers that can be shipped to executors."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache, partial
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tablepulse.llm.batches import to_numpy
from tablepulse.llm.pieces import Pieces, to_lists
from tablepulse.llm.word_memory import Encoder, WordCache

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_TEXTS_PER_CALL = 64
_WORDS_PER_LINE = 64
_SEPARATOR = "\x01"
_SPACING_PROBE = " It's  1,024\tkm\r\n\nto Zürich . "


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a ``tokenizers`` or ``sentencepiece`` vocabulary file.

    Attributes:
        library: The library that reads the file.
        version: A digest of the file contents and the library version.
        by_word: Whether the tokenizer drops whitespace and never merges across it. If so, each
            distinct word is encoded only once, which produces the same ids several times faster.
    """

    library: str
    version: str
    by_word: bool
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def load(cls, path: str | Path, by_word: bool = False) -> Tokenizer:
        """Load a ``.json`` or ``.model`` file. Executors do not need access to the file."""
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        library = _LIBRARY_BY_SUFFIX[path.suffix]
        content = path.read_bytes()
        release = f"{library} {metadata.version(library)}\n".encode()
        tokenizer = cls(
            library, hashlib.sha256(release + content).hexdigest(), by_word, content
        )
        probe = pa.array([_SPACING_PROBE])
        if by_word and tokenizer.encode(probe) != _load_library_encoder(tokenizer)(
            probe
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot work word by word"
            )
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without truncating or adding special tokens."""
        if not self.by_word:
            return _load_library_encoder(self)(texts)
        words = Pieces.words(texts)
        return words.expand(_get_word_cache(self).encode(words.distinct))


@lru_cache(maxsize=1)
def _get_word_cache(tokenizer: Tokenizer) -> WordCache:
    return WordCache(partial(_encode_words_batched, _load_library_encoder(tokenizer)))


def _encode_words_batched(encode: Encoder, words: pa.Array) -> pa.ListArray:
    """Encode many words per text to amortize the library's per-text overhead.

    That overhead is about the cost of encoding a word. Each word is followed by a separator. If
    the separator id does not appear exactly once per word, fall back to encoding them individually.
    """
    bounds = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
    delimited = pc.binary_join_element_wise(words, _SEPARATOR, " ")
    ids = to_numpy(
        encode(pc.binary_join(to_lists(delimited, np.diff(bounds)), " ")).values
    )
    is_separator = np.isin(ids, to_numpy(encode(pa.array([_SEPARATOR])).values))
    if is_separator.sum() != len(words):
        return encode(words)
    return to_lists(
        ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
    )


@lru_cache(maxsize=2)
def _load_library_encoder(tokenizer: Tokenizer) -> Encoder:
    if tokenizer.library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda texts: pa.array(
            processor.encode(texts.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
        )

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    model.no_truncation()
    model.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        ids = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = to_numpy(texts[start : start + _TEXTS_PER_CALL]).tolist()
            encodings = model.encode_batch_fast(batch, add_special_tokens=False)
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(ids)

    return encode
