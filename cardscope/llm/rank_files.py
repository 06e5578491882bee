"""Parse ``tiktoken``-style rank files, which list only tokens and ranks, and infer their BPE merges.

A rank-based tokenizer merges any adjacent pair whose bytes form a token, lowest rank first. No earlier merge has
crossed the pair's outer boundaries, so running BPE on the token's bytes alone yields the same pair. Each token
therefore comes from exactly one pair, and a standard merge list produces the same ids.
"""

from base64 import b64decode
from collections.abc import Mapping
from itertools import pairwise


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse one base64 token and its rank per line. All 256 single-byte tokens must be present."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a rank file needs a token for each of the 256 bytes")
    return ranks


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, token_rank), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"the token of rank {token_rank} does not arise from merging earlier ones"
            )
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def infer_merges(ranks: Mapping[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Return each multi-byte token's merge pair in rank order. Raises ``ValueError`` if a token is unreachable."""
    return [
        _find_last_merge(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
