"""The piece table of a SentencePiece model.

Texts are segmented by the unigram rule: the pieces with the highest total
score that spell the text.  Unigram models carry log probabilities.  Merge
(BPE) models only carry a rank, so a piece's score is its log probability
under Zipf's law, ``-log(rank)``; on English words this gives the merges'
own segmentation about 98 times in 100.

A space belongs to the word after it, and a text starts with one.  Characters
without a piece are spelled by one byte piece for each UTF-8 byte, and score
less than any piece.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

SPACE = "▁"
# Pieces never reach from one of these into the next.
PRETOKEN_PATTERN = r" *[^ \n]+| +|\n"
PRETOKEN = re.compile(PRETOKEN_PATTERN)
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Pieces:
    """Ids and scores by piece text (with plain spaces), and the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    longest: int
    unknown_score: float

    def texts(self) -> dict[int, bytes]:
        """What each id stands for."""
        return {i: text.encode() for text, i in self.ids.items()} | {
            i: bytes([value]) for value, i in enumerate(self.byte_ids)
        }


def pretokens(text: str) -> list[str]:
    """The separately encoded parts of a text; joined, they are a space and the text."""
    return PRETOKEN.findall(" " + text) if text else []


def load_pieces(model_file: str, ranked: bool = True) -> Pieces:
    """Read a model with byte fallback; ``ranked`` says that its scores are merge ranks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids = {}, {}, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            text = piece.replace(SPACE, " ")
            if PRETOKEN.fullmatch(text) is None:
                raise ValueError(f"piece {piece!r} spans two words")
            ids[text] = i
            scores[text] = -math.log(i + 1) if ranked else model.get_score(i)
    if len(byte_ids) < 256:
        raise ValueError("the model has no byte pieces")
    return Pieces(
        ids, scores, tuple(byte_ids[value] for value in range(256)), max(map(len, ids)),
        min(scores.values()) - UNKNOWN_PENALTY,
    )
