"""Incremental token counting for edited text, using a segment tree over its pre-tokens.

Byte-pair encoding never merges across pre-tokens, so a text's token count is the sum over its
pre-tokens. Each leaf stores the character and token counts of a few consecutive pre-tokens, and
each internal node stores the sums of its two children. An edit is located by descending the tree
by character offset. Only the leaves from just before the edit up to the first unchanged boundary
are split and encoded again.
"""

import base64

import numpy as np
import regex
import tiktoken
import xxhash

# Pre-tokenization pattern for byte-level BPE vocabularies. It has no lookbehind, and looks ahead
# at most two characters past the end of a pre-token.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LOOK_AHEAD = 2

_PRETOKENS_PER_LEAF = 8
_CACHE_SIZE = 2**19
_CHARACTERS, _TOKENS = 0, 1


class Tokenizer(dict):
    """Lazy cache of token counts per pre-token, given the contents of a `.tiktoken` rank file."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "pre-token", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._identity = xxhash.xxh64_intdigest(rank_file)
        self.pattern = regex.compile(PRETOKEN_PATTERN)

    def __missing__(self, pretoken: str) -> int:
        if len(self) >= _CACHE_SIZE:
            self.clear()
        count = self[pretoken] = len(self._encoding.encode_ordinary(pretoken))
        return count

    def seal(self, text: str) -> bytes:
        """Return a checksum of the text and this vocabulary."""
        return xxhash.xxh64_digest(text.encode(), self._identity)


class TokenCountedText:
    """A text with its segment tree. `encoded_characters` counts the characters encoded so far."""

    def __init__(
        self, text: str, tokenizer: Tokenizer, serialized_tree: bytes | None = None
    ):
        self.text = text
        self._tokenizer = tokenizer
        self.encoded_characters = 0
        if serialized_tree and serialized_tree.startswith(
            checksum := tokenizer.seal(text)
        ):
            self._sums = (
                np.frombuffer(serialized_tree, "<i4", offset=len(checksum))
                .reshape(-1, 2)
                .copy()
            )
        else:
            self._build(
                self._encode(tokenizer.pattern.findall(text), _PRETOKENS_PER_LEAF)
            )

    @property
    def tokens(self) -> int:
        return self._sums.item(1, _TOKENS)

    def stored_tree(self) -> bytes:
        """Serialize the tree with a checksum that restricts reuse to this text and vocabulary."""
        return self._tokenizer.seal(self.text) + self._sums.tobytes()

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace `length` characters at `start`, clamping the range to the text."""
        start, end = (
            min(max(pos, 0), len(self.text)) for pos in (start, start + max(length, 0))
        )
        first_leaf, scan_start = self._leaf_at(start - _LOOK_AHEAD)
        last_leaf, boundary = self._leaf_at(end)
        boundary += (
            self._sums.item(last_leaf, _CHARACTERS) + len(replacement) - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        pretokens = []
        for match in self._tokenizer.pattern.finditer(self.text, scan_start):
            pretokens.append(match[0])
            while boundary < match.end():
                last_leaf += 1
                boundary += self._sums.item(last_leaf, _CHARACTERS)
            if boundary == match.end():
                break
        self._rewrite(first_leaf, last_leaf + 1, pretokens)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at or nearest to a character position."""
        node, start, sums = 1, 0, self._sums
        while 2 * node < len(sums):
            node *= 2
            middle = start + sums.item(node, _CHARACTERS)
            if position >= middle and sums.item(node + 1, _CHARACTERS):
                node, start = node + 1, middle
        return node, start

    def _rewrite(self, low: int, high: int, pretokens: list[str]) -> None:
        """Overwrite a range of leaves with the pre-tokens, rebuilding the tree on overflow."""
        sums = self._sums
        leaf_size = max(1, -(-len(pretokens) // (high - low)))
        if leaf_size > 2 * _PRETOKENS_PER_LEAF:
            leaves = self._encode(pretokens, _PRETOKENS_PER_LEAF)
            self._build(
                np.concatenate((sums[len(sums) // 2 : low], leaves, sums[high:]))
            )
            return
        leaves = self._encode(pretokens, leaf_size)
        sums[low:high] = 0
        sums[low : low + len(leaves)] = leaves
        self._add_up(low, high)

    def _encode(self, pretokens: list[str], leaf_size: int) -> np.ndarray:
        sizes = np.empty((len(pretokens), 2), "<i4")
        sizes[:, _CHARACTERS] = np.fromiter(map(len, pretokens), "<i4")
        sizes[:, _TOKENS] = np.fromiter(
            map(self._tokenizer.__getitem__, pretokens), "<i4"
        )
        leaves = np.add.reduceat(sizes, np.arange(0, len(sizes), leaf_size))
        self.encoded_characters += int(leaves[:, _CHARACTERS].sum())
        return leaves

    def _build(self, leaves: np.ndarray) -> None:
        leaves = leaves[leaves[:, _CHARACTERS] > 0]
        capacity = 1 << len(leaves).bit_length()
        self._sums = np.zeros((2 * capacity, 2), "<i4")
        self._sums[capacity : capacity + len(leaves)] = leaves
        self._add_up(capacity, 2 * capacity)

    def _add_up(self, low: int, high: int) -> None:
        """Recompute the sums for all ancestors of a range of nodes."""
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self._sums[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self._sums[low:high])
