"""Tokenizer file loading and a memoization cache for tokenization results."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from pathlib import Path
from typing import Any


def read_tokenizer(path: str | Path) -> str:
    """Read a ``tokenizers`` JSON file as a string. Relative paths are resolved against ``$TOKENIZER_DIR``.

    Only the driver needs the file; tasks receive its contents by broadcast.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class MemoCache(dict):
    """Memoizes ``compute`` by argument and clears itself at ``capacity``. Cache hits run no Python code."""

    def __init__(self, compute: Callable[[Any], Any], capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value
