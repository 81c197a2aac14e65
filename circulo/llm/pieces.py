"""Unigram segmentation of text into the pieces of a SentencePiece vocabulary.

A text is cut into pre-tokens before every space that follows another character
and around line feeds; no piece crosses these cuts. The best segmentation of all
distinct pre-tokens of a batch is found together: they form a trie, and the
forward (Viterbi) score of each shared prefix is computed once, level by level.
Pre-tokens of over ``LONG_PRE_TOKEN`` bytes, such as paragraphs without spaces, are
scored byte by byte instead, each as a whole.

Scores are log-probabilities. A vocabulary that only ranks its pieces (scores
``0, -1, -2, ...`` as byte-pair models store them) gets those of Zipf's law. A byte that no piece
covers is spelled by its byte piece, at a cost above that of any other piece.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from circulo.llm.shingles import byte_codes, span_codes, text_bytes

VOCABULARY = "piece_bpe_32k.model"
LONG_PRE_TOKEN = 512
BLOCK = 1 << 17
BYTE_COST = 10.0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 20


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@dataclass
class Forward:
    """The trie's nodes (0 is the root) and, per pre-token, the node at which it ends."""

    best: np.ndarray
    second: np.ndarray
    count: np.ndarray
    piece: np.ndarray
    back: np.ndarray
    terminal: np.ndarray

    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of all pre-tokens in one array, and where each one's begin."""
        sizes = self.count[self.terminal].astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        out = np.empty(offsets[-1], np.int32)
        at, node = offsets[1:] - 1, self.terminal
        while len(node):
            out[at] = self.piece[node]
            node = self.back[node]
            more = node > 0
            node, at = node[more], at[more] - 1
        return out, offsets


class PieceModel:
    """Pieces with their log-probabilities; small enough to travel with a task."""

    def __init__(self, pieces: dict[bytes, tuple[int, float]], byte_ids: np.ndarray):
        self.pieces = pieces
        self.byte_ids = byte_ids.astype(np.int32)
        self.byte_score = min(score for _, score in pieces.values()) - BYTE_COST
        self.longest = max(map(len, pieces))

    @classmethod
    def load(cls, path: str) -> PieceModel:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        byte_ids = np.zeros(256, np.int64)
        scores: dict[bytes, tuple[int, float]] = {}
        for i in ids:
            text = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(text[3:5], 16)] = i
            elif re.fullmatch(r" *[^ \n]*", spaced := text.replace("▁", " ")):
                scores[spaced.encode()] = (i, model.get_score(i))
        return cls(_as_log_probabilities(scores), byte_ids)

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        codes = np.zeros(len(self.pieces), np.uint64)
        for k, piece in enumerate(self.pieces):
            code = 0
            for b in piece:
                code = (code * int(_STEP) + int(byte_codes(False)[b])) & ((1 << 64) - 1)
            codes[k] = code
        order = np.argsort(codes)
        ids, scores = (np.array(x)[order] for x in zip(*self.pieces.values(), strict=True))
        used = np.zeros(1 << _SLOTS, bool)
        used[codes >> np.uint64(64 - _SLOTS)] = True
        return codes[order], ids.astype(np.int32), scores.astype(np.float64), used

    def forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Forward:
        """Score every prefix of the pre-tokens ``data[starts[i]:ends[i]]`` once."""
        long = np.flatnonzero(ends - starts > LONG_PRE_TOKEN)
        if len(long) == 0:
            return self._trie(data, starts, ends)
        trie = self._trie(data, starts, np.where(ends - starts > LONG_PRE_TOKEN, starts, ends))
        nodes = [[trie.best, trie.second, trie.count, trie.piece, trie.back]]
        made = len(trie.best)
        for k in long:
            *columns, back = self._chain(data[starts[k] : ends[k]])
            nodes.append([*columns, np.where(back > 0, back + (made - 1), 0).astype(np.int32)])
            made += len(back)
            trie.terminal[k] = made - 1
        return Forward(*map(np.concatenate, zip(*nodes, strict=True)), trie.terminal)

    def _matches(self, data: np.ndarray, since: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """End, length, id and score of all pieces in ``data`` that end after ``since``, by end and length."""
        table, ids, scores, used = self._table
        last = byte_codes(False)[data]
        codes, found = last, []
        for length in range(1, min(self.longest, len(data)) + 1):
            if length > 1:
                codes = codes[:-1] * _STEP + last[length - 1 :]
            maybe = np.flatnonzero(used[codes >> np.uint64(64 - _SLOTS)])
            row = np.searchsorted(table, codes[maybe]).clip(max=len(table) - 1)
            hit = (table[row] == codes[maybe]) & (maybe + length > since)
            found.append((maybe[hit] + length, np.full(hit.sum(), length), row[hit]))
        end, length, row = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        return end[order], length[order], ids[row[order]], scores[row[order]]

    def _chain(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Best and second score, count, piece and back pointer after each byte of one long pre-token.

        It is read in blocks; each goes on from the scores of the last ``longest`` positions.
        """
        size = len(data)
        best, second = np.empty(size), np.empty(size)
        count, piece, back = (np.empty(size, np.int32) for _ in range(3))
        tops, nexts, counts = [0.0], [-np.inf], [0]  # of the positions from ``base`` on
        base = 0
        for at in range(0, size, BLOCK):
            to = min(at + BLOCK, size)
            end, length, ids, scores = self._matches(data[base:to], at - base)
            bounds = np.searchsorted(end, np.arange(at - base + 1, to - base + 2)).tolist()
            length, ids, scores = length.tolist(), ids.tolist(), scores.tolist()
            spelled = self.byte_ids[data[at:to]].tolist()
            chosen, origins = [], []
            for here, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), at - base + 1):
                top, following = tops[here - 1] + self.byte_score, nexts[here - 1] + self.byte_score
                won, origin = spelled[here - 1 - (at - base)], here - 1
                for k in range(low, high):
                    start = here - length[k]
                    one, two = tops[start] + scores[k], nexts[start] + scores[k]
                    if one > top:
                        following = max(top, two, following)
                        top, won, origin = one, ids[k], start
                    elif one > following:
                        following = one
                tops.append(top)
                nexts.append(following)
                counts.append(counts[origin] + 1)
                chosen.append(won)
                origins.append(origin + base)
            new = slice(at - base + 1, None)
            best[at:to], second[at:to], count[at:to] = tops[new], nexts[new], counts[new]
            piece[at:to], back[at:to] = chosen, origins
            keep = min(self.longest, to)
            tops, nexts, counts = tops[-keep - 1 :], nexts[-keep - 1 :], counts[-keep - 1 :]
            base = to - keep
        return best, second, count, piece, back

    def _trie(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Forward:
        table, ids, scores, used = self._table
        room = int((ends - starts).sum()) + 1
        best, second = np.zeros(room), np.full(room, -np.inf)
        count, piece, back = (np.zeros(room, np.int32) for _ in range(3))
        terminal = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(ends > starts)
        above = np.zeros(len(starts), np.int64)
        # Per node of the last level: codes of its suffixes and the nodes before them, by length.
        codes, before = np.empty((0, 1), np.uint64), np.zeros((1, 1), np.int32)
        made, depth = 1, 0
        while len(active):
            key, node = np.unique(above[active] << 8 | data[starts[active] + depth], return_inverse=True)
            parent, byte = key >> 8, key & 255
            last = byte_codes(False)[byte]
            codes = np.vstack([last, codes[: self.longest - 1, parent] * _STEP + last])
            before = before[: self.longest, parent]
            own = slice(made, made + len(key))
            top, next_top = best[before[0]] + self.byte_score, second[before[0]] + self.byte_score
            chosen, origin = self.byte_ids[byte], before[0].copy()
            for length in range(len(codes)):
                maybe = np.flatnonzero(used[codes[length] >> np.uint64(64 - _SLOTS)])
                row = np.searchsorted(table, codes[length, maybe]).clip(max=len(table) - 1)
                hit = table[row] == codes[length, maybe]
                maybe, row = maybe[hit], row[hit]
                start = before[length, maybe]
                one, two = best[start] + scores[row], second[start] + scores[row]
                old = top[maybe]
                next_top[maybe] = np.maximum(np.maximum(np.minimum(old, one), two), next_top[maybe])
                won = one > old
                top[maybe[won]], chosen[maybe[won]], origin[maybe[won]] = one[won], ids[row[won]], start[won]
            best[own], second[own], piece[own], back[own] = top, next_top, chosen, origin
            count[own] = count[origin] + 1
            before = np.vstack([np.arange(made, made + len(key), dtype=np.int32), before])
            above[active], terminal[active] = node, node + made
            made += len(key)
            depth += 1
            active = active[ends[active] - starts[active] > depth]
        return Forward(best[:made], second[:made], count[:made], piece[:made], back[:made], terminal)

    def edges(self, text: bytes) -> list[list[tuple[int, int, float]]]:
        """For every end position: (start, piece id, score) of the pieces that end there."""
        into: list[list[tuple[int, int, float]]] = [[]]
        for end in range(1, len(text) + 1):
            spelled = (end - 1, int(self.byte_ids[text[end - 1]]), self.byte_score)
            found = [spelled]
            for start in range(max(0, end - self.longest), end):
                if known := self.pieces.get(text[start:end]):
                    found.append((start, *known))
            into.append(found)
        return into

    def n_best(self, text: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations (score, piece ids), best first.

        The forward scores are the exact cost of what is left of a partial path,
        so the A* search from the end pops complete paths in order of score. Of
        paths with equal scores the one closest to completion goes first;
        otherwise a long run of one character would open all its ties.
        """
        if len(text) > LONG_PRE_TOKEN:
            return self._n_best_of_long(text, n)
        into = self.edges(text)
        forward = [0.0]
        for end in range(1, len(text) + 1):
            forward.append(max(forward[start] + score for start, _, score in into[end]))
        agenda: list[tuple] = [(0.0, len(text), 0, 0.0, ())]
        found: list[tuple[float, tuple[int, ...]]] = []
        pushed = 0
        while agenda and len(found) < n:
            _, at, _, behind, path = heapq.heappop(agenda)
            if at == 0:
                pieces = []
                while path:
                    piece, path = path
                    pieces.append(piece)
                found.append((behind, tuple(pieces)))
                continue
            for start, piece, score in into[at]:
                total, pushed = behind + score, pushed + 1
                loss = round(forward[-1] - forward[start] - total, 6)
                heapq.heappush(agenda, (loss, start, pushed, total, (piece, path)))
        return found

    def _n_best_of_long(self, text: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The same from the ``n`` best ways to every position: linear time, however many ties there are."""
        end, *columns = self._matches(np.frombuffer(text, np.uint8), 0)
        bounds = np.searchsorted(end, np.arange(1, len(text) + 2)).tolist()
        scores = {0: [0.0]}  # of the last ``longest`` positions
        starts, ranks, pieces = array("i", [0] * n), array("i", [0] * n), array("i", [0] * n)
        for at, byte in enumerate(text, 1):
            known = zip(*(c[bounds[at - 1] : bounds[at]].tolist() for c in columns), strict=True)
            ways = [
                (before + score, at - length, rank, piece)
                for length, piece, score in ((1, int(self.byte_ids[byte]), self.byte_score), *known)
                for rank, before in enumerate(scores[at - length])
            ]
            ways.sort(key=itemgetter(0), reverse=True)
            del ways[n:]
            scores[at] = [way[0] for way in ways]
            scores.pop(at - self.longest, None)
            for _, start, rank, piece in (ways + ways[:1] * n)[:n]:
                starts.append(start)
                ranks.append(rank)
                pieces.append(piece)
        found = []
        for rank, score in enumerate(scores[len(text)]):
            at, path = len(text), []
            while at:
                own = at * n + rank
                path.append(pieces[own])
                at, rank = starts[own], ranks[own]
            found.append((score, tuple(reversed(path))))
        return found


def _as_log_probabilities(pieces: dict[bytes, tuple[int, float]]) -> dict[bytes, tuple[int, float]]:
    if not all(score == int(score) for _, score in pieces.values()):
        return pieces
    ranked = sorted(pieces.items(), key=lambda p: (-p[1][1], p[1][0]))
    total = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {text: (i, float(-np.log(rank * total))) for rank, (text, (i, _)) in enumerate(ranked, 1)}


@lru_cache(maxsize=4)
def load_model(path: str) -> PieceModel:
    return PieceModel.load(path)


@dataclass
class PreTokens:
    """Distinct pre-tokens of a batch (as byte spans) and the texts as rows of them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    member: np.ndarray
    first: np.ndarray


def pre_tokens(texts: pa.Array) -> PreTokens:
    """Cut every text, with a space put before it, into pre-tokens. Null and empty texts have none."""
    texts = pc.fill_null(texts, "")
    lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
    data, offsets = text_bytes(pc.binary_join_element_wise(lead, texts, ""))
    if len(data) == 0:
        none = np.empty(0, np.int64)
        return PreTokens(data, none, none, none, np.zeros(len(texts) + 1, np.int64))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((data[1:] == 0x20) & (data[:-1] != 0x20)) | (data[1:] == 0x0A) | (data[:-1] == 0x0A)
    cut[offsets] = True
    at = np.flatnonzero(cut)
    codes = span_codes(data, at[:-1], at[1:], fold_case=False)
    _, index, member = np.unique(codes, return_index=True, return_inverse=True)
    return PreTokens(data, at[:-1][index], at[1:][index], member, np.searchsorted(at, offsets))


def per_text(values: np.ndarray, tokens: PreTokens) -> np.ndarray:
    """Sum of a value per distinct pre-token over each text's pre-tokens."""
    running = np.concatenate([[0], np.cumsum(values[tokens.member])])
    return running[tokens.first[1:]] - running[tokens.first[:-1]]
