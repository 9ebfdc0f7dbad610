"""Public byte-level vocabularies, stored as one base64 piece and its rank per line."""

import base64
import os
from pathlib import Path

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"


def read_pieces(path: str | os.PathLike | None = None) -> list[bytes]:
    """Read pieces in rank order, defaulting to the multilingual vocabulary in `TOKENIZER_DIR`."""
    vocab_path = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_VOCAB_FILE)
    )
    lines = (
        line.split() for line in vocab_path.read_bytes().splitlines() if line.strip()
    )
    pieces_by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    if set(pieces_by_rank) != set(range(len(pieces_by_rank))):
        raise ValueError(f"the ranks in {vocab_path} must run from 0 without gaps")
    if not {bytes([byte]) for byte in range(256)} <= set(pieces_by_rank.values()):
        raise ValueError(f"{vocab_path} must have a piece for every single byte")
    return [pieces_by_rank[rank] for rank in range(len(pieces_by_rank))]
