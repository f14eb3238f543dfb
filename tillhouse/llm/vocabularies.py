"""Count tokens using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

TokenCounter = Callable[[str], int]

# Pre-tokenization pattern for byte-level BPE, written to avoid backtracking.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
_LONG_TEXT_THRESHOLD = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file, serialized and sent to the executors with the job."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, file_name: str, folder: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken``, ``.json`` or ``.model`` file from ``folder`` or ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        if path.suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"{file_name} is not one of the kinds {', '.join(_COUNTER_FACTORIES)}."
            )
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from a modified file are tracked separately."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def counter(self) -> TokenCounter:
        """Return a token-counting function that treats special tokens as ordinary text."""
        return _COUNTER_FACTORIES[Path(self.file_name).suffix](self.content)


# Each factory imports its library lazily, so only the one in use has to be installed.
def _make_tiktoken_counter(content: bytes) -> TokenCounter:
    import regex
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _LONG_TEXT_THRESHOLD:
            return len(encoding.encode_ordinary(text))
        # The encoder's own pre-tokenizer overflows its stack on very long runs of whitespace.
        return sum(
            len(encoding.encode_ordinary(match[0]))
            for match in regex.finditer(_PRETOKENIZE_PATTERN, text)
        )

    return count_tokens


def _make_huggingface_counter(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_huggingface_counter,
    ".model": _make_sentencepiece_counter,
}
