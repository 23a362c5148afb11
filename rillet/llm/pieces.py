"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three machines are composed with each input.  The normaliser puts a blank in front of the text and
writes blanks as the piece mark.  The piece machine has an arc for every vocabulary piece, weighted by
its negative score.  Byte fallback gives every character outside the vocabulary a path of byte pieces.

The shortest path in the tropical semiring (least sum of weights) gives the ids.

A unigram model allows every pair of neighbours, so the weights alone decide.  For a byte-pair model a
path is valid only where the model's merges would leave two neighbouring pieces apart.  Exactly one path
is then left, which is the segmentation of the model's own encoder.  It is searched for piece by piece,
so the composed machine is built only where the search goes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import received, send

MARK = "▁"
REMEMBERED = 1_000_000
SEEN_AHEAD = 4
SHORT = tuple(range(SEEN_AHEAD - 1, 0, -1))
NEVER = float("inf")


@dataclass
class PieceTransducer:
    """A compiled vocabulary: ids and weights of pieces, byte pieces, and each id's bytes."""

    ids: dict[str, int]
    weights: dict[str, float]
    bytes_of: list[bytes]
    byte_ids: list[int]
    merges: bool
    lengths: dict[str, list[int]] = field(default_factory=dict)
    units: re.Pattern = field(default_factory=lambda: re.compile(rf"\n|{MARK}*[^{MARK}\n]+|{MARK}+"))
    growth: dict[str, tuple | None] = field(default_factory=dict)
    after: dict[str, dict[str, bool]] = field(default_factory=dict)
    known: dict[str, list[int]] = field(default_factory=dict)
    tried: int = 0

    def __post_init__(self):
        # Lengths to try where a text goes on with the given characters, longest first.
        found: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) >= SEEN_AHEAD:
                found.setdefault(piece[:SEEN_AHEAD], set()).add(len(piece))
        for start, sizes in found.items():
            sizes |= {1, *(n for n in range(2, SEEN_AHEAD) if start[:n] in self.ids)}
            self.lengths[start] = sorted(sizes, reverse=True)
        self.unknown = max(self.weights.values(), default=0.0) + 10
        if any("\n" in piece or MARK in piece.lstrip(MARK) for piece in self.ids):
            self.units = re.compile(r"(?s).+")  # pieces span words, so a text is one unit

    def grown(self, piece: str) -> tuple[list, list] | None:
        """How a piece's first and its last part grow as the piece is merged from characters.

        Merges go by weight, the leftmost first on ties.  Each part comes with the weight of the merge
        that ends it.  None if the merges do not lead to this piece.
        """
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            weight, i = min(((self.weights.get(a + b, NEVER), i)
                             for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))))
            if weight == NEVER:
                return None
            if i == 0:
                first.append((parts[0], weight))
            if i == len(parts) - 2:
                last.append((parts[-1], weight))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (piece, NEVER)], [*last, (piece, NEVER)]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces apart: no merge across their border comes first."""
        self.tried += 1
        if len(right) > 1 and right not in self.weights:
            return False
        for piece in (left, right):
            if piece not in self.growth:
                self.growth[piece] = self.grown(piece)
        if self.growth[right] is None or not left:
            return self.growth[right] is not None
        ends, starts, i, j = self.growth[left][1], self.growth[right][0], 0, 0
        while True:
            (end, end_until), (start, start_until) = ends[i], starts[j]
            across = self.weights.get(end + start, NEVER)
            if across < end_until and across <= start_until:
                return False
            if end_until == start_until == NEVER:
                return True
            if end_until <= start_until:
                i += 1
            else:
                j += 1

    def only_path(self, unit: str) -> list[str]:
        """The one valid path of a byte-pair model.

        Each beginning of a text has one segmentation, so a position that leads nowhere is never tried again.
        """
        size, lengths = len(unit), self.lengths
        path, at, shut = [""], 0, set()
        while at < size:
            after = self.after.setdefault(path[-1], {})
            for length in lengths.get(unit[at:at + SEEN_AHEAD], SHORT):
                piece = unit[at:at + length]
                valid = after.get(piece)
                if valid is None:
                    valid = after[piece] = self.may_follow(path[-1], piece)
                if valid and at + len(piece) not in shut:
                    path.append(piece)
                    at += len(piece)
                    break
            else:
                shut.add(at)
                at -= len(path.pop())
        return path[1:]

    def lightest_path(self, unit: str) -> list[str]:
        """The path of least weight, where any piece may follow any other."""
        total, last = [0.0] + [NEVER] * len(unit), [""] * (len(unit) + 1)
        for at in range(len(unit)):
            for length in self.lengths.get(unit[at:at + SEEN_AHEAD], SHORT):
                piece = unit[at:at + length]
                weight = total[at] + self.weights.get(piece, self.unknown if length == 1 else NEVER)
                if weight < total[at + len(piece)]:
                    total[at + len(piece)], last[at + len(piece)] = weight, piece
        path, at = [], len(unit)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def shortest_path(self, unit: str) -> list[int]:
        """Ids along the shortest path through one unit; characters outside the vocabulary give their bytes."""
        out: list[int] = []
        for piece in self.only_path(unit) if self.merges else self.lightest_path(unit):
            out.extend([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])
        return out

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        if not text:
            return out
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if self.tried > REMEMBERED:
            self.after.clear()
            self.growth.clear()
            self.tried = 0
        known = self.known
        for unit in self.units.findall(MARK + text.replace(" ", MARK)):
            path = known.get(unit)
            if path is None:
                path = self.shortest_path(unit)
                if len(unit) < 64:
                    known[unit] = path
            out += path
        return out

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


def compile_model(model_file: str) -> PieceTransducer:
    """Read a SentencePiece model with an identity normaliser and byte fallback."""
    from sentencepiece import sentencepiece_model_pb2 as model_format
    model = model_format.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{model_file} has a normaliser other than a leading blank and marked blanks")
    ids, weights, bytes_of, byte_ids = {}, {}, [], [0] * 256
    for i, piece in enumerate(model.pieces):
        value = b""
        if piece.type == piece.BYTE:
            value = bytes([int(piece.piece[3:5], 16)])
            byte_ids[value[0]] = i
        elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
            value = piece.piece.replace(MARK, " ").encode()
            ids[piece.piece], weights[piece.piece] = i, -piece.score
        bytes_of.append(value)
    return PieceTransducer(ids, weights, bytes_of, byte_ids, model.trainer_spec.model_type == 2)


def encode_documents(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, each decoded again as a check.

    Returns one row per input row: doc_id, n_tokens, ids, restored (the decoded ids give the text back).
    Null and empty texts have no tokens.  A text that holds the piece mark itself comes back with a
    blank in its place and is not restored.  Other columns are ignored.
    """
    sent = send(docs, compile_model(model_file))

    def encode(batches):
        machine = received(sent)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [text or "" for text in part["body"].to_pylist()]
                ids = [machine.encode(text) for text in texts]
                restored = [machine.decode(i) == text for i, text in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_tokens": pa.array(list(map(len, ids)), pa.int32()),
                    "ids": pa.array(ids, pa.list_(pa.int32())), "restored": pa.array(restored)})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("body"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens int, ids array<int>, restored boolean")
