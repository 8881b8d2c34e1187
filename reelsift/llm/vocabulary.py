"""Load byte-level BPE vocabularies from public tokenizer files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and ``merges`` as rows of (left id, right id, rank, merged id).

    If ``whole_slices`` is set, a slice already in the vocabulary is emitted as a single token
    without applying merges.
    """

    tokens: list[bytes]
    merges: np.ndarray
    whole_slices: bool


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / name


def read_tiktoken_ranks(path: str | Path) -> Vocabulary:
    """Read a tiktoken rank file. Two tokens that concatenate to a third merge at its rank."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines())
    ids = {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}
    merges = [
        (ids[token[:split]], ids[token[split:]], rank, rank)
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    ]
    return _build_vocabulary(ids, merges, whole_slices=True)


def read_tokenizer(path: str | Path) -> Vocabulary:
    """Read a Hugging Face byte-level BPE file. Special token strings are treated as plain text."""
    tokenizer = json.loads(Path(path).read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if tokenizer["normalizer"] or not required_config.items() <= pre_tokenizer.items():
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)]
    # This format encodes non-printable bytes as code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, 256))
    tokens = {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in ids.items()
    }
    return _build_vocabulary(
        tokens, merges, whole_slices=model.get("ignore_merges", False)
    )


def _build_vocabulary(
    ids: dict[bytes, int], merges: list[tuple], whole_slices: bool
) -> Vocabulary:
    tokens = [b""] * (max(ids.values()) + 1)
    for token, id_ in ids.items():
        tokens[id_] = token
    return Vocabulary(tokens, np.array(merges, np.int32).reshape(-1, 4), whole_slices)
