"""Tokenizer files on the workers: the file's bytes travel with the task, and each worker
remembers the tokens of the white-space separated chunks it has met."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
ID_BYTES = 4
# A Latin word and the marks behind it; normal forms and lower-casing keep it in one piece.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_VARIABLE], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class ChunkIds(dict):
    """Token ids of text chunks, as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and never form a token across it: a text's ids are
    then the ids of its chunks in a row, so each chunk is encoded once per worker.  If the
    tokenizer lower-cases, a plain word shares the ids of its lower-case form.  The memory is
    emptied when it holds ``limit`` chunks; only speed depends on it.
    """

    def __init__(self, tokenizer_file: bytes, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.limit = limit
        self.folds = "Lowercase" in json.dumps(json.loads(tokenizer_file).get("normalizer"))

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        plain = PLAIN_WORD.fullmatch(chunk) if self.folds else None
        if plain and (plain[2] or not chunk.islower()):
            ids = self[plain[1].lower()] + self[plain[2]]
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_file: bytes) -> ChunkIds:
    """The memory of this worker process, kept from task to task."""
    return ChunkIds(tokenizer_file)
