"""Public tokenizer files, which are read on the driver and broadcast to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder, name))


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each piece of a SentencePiece model to its score, excluding byte and special tokens."""
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    )
    return {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
