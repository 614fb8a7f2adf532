"""Token ids of whole texts from a tokenizer file that treats words on their own."""

from __future__ import annotations

import functools
import os
from collections.abc import Sequence

#: Python splits words at these characters; tokenizers don't.
_NOT_SPACES = "\x1c\x1d\x1e\x1f"


class WordTokens:
    """Encodes texts with a ``tokenizers`` file, each distinct word only once.

    The tokenizer must drop white space and never join or judge characters across it.
    The ids then equal those of the whole text.  Known words are forgotten when they
    take more than ``most_bytes``.
    """

    def __init__(self, path: str, most_bytes: int = 128 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_bytes, self.size, self.known = most_bytes, 0, {}

    def _encoded(self, texts: Sequence[str]) -> list[bytes]:
        import numpy as np

        return [np.asarray(x.ids, "<u4").tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if self.size > self.most_bytes:
            self.size, self.known = 0, {}
        whole = {k for k, x in enumerate(texts) if any(c in x for c in _NOT_SPACES)}
        words = [[] if k in whole else x.split() for k, x in enumerate(texts)]
        new = list(set().union(*words).difference(self.known))
        self.known.update(zip(new, self._encoded(new)))
        self.size += sum(map(len, new)) + 100 * len(new)
        known = self.known.__getitem__
        return [self._encoded([texts[k]])[0] if k in whole else b"".join(map(known, x)) for k, x in enumerate(words)]


@functools.cache
def shared_tokens(path: str) -> WordTokens:
    """One encoder for each Python process, so that a worker's later tasks know the words of earlier ones."""
    return WordTokens(path)
