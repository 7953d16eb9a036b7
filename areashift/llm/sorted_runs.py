"""Front-coded sorted string runs and their k-way merge with an LCP-aware loser tree.

Front coding stores each string as the length of its longest common prefix (LCP) with the previous string (``shared``)
and the remaining bytes (``tail``).
The tree follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Sequence

import numpy as np

_EXHAUSTED = -1


def compute_lcp_array(strings: Sequence[bytes]) -> np.ndarray:
    """Return the length in bytes of each string's common prefix with the previous string; 0 for the first."""
    lengths = np.fromiter(map(len, strings), np.int32, len(strings))
    width = lengths.max(initial=0) + 1
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros(len(strings), np.int32)
    lcps[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return lcps


def front_decode(shared: Sequence[int], tails: Sequence[bytes]) -> list[bytes]:
    string = b""
    return [string := string[:lcp] + tail for lcp, tail in zip(shared, tails)]


def common_prefix(one: bytes, other: bytes) -> int:
    length = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def merge_runs(
    shared: Sequence[int], tails: Sequence[bytes], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge the non-empty front-coded runs delimited by ``offsets`` and return the sorted indices and their LCP array.

    Each node stores the losing run and the LCP of its head with the winning head. Along the last winner's path to
    the root, these LCPs are all relative to the string just emitted, as is the front coding of that run's next string.
    The longer LCP wins without a string comparison; on a tie, only the bytes after the common prefix are compared.
    """
    num_runs = len(offsets) - 1
    cursors = list(offsets[:-1])
    heads = [tails[cursor] for cursor in cursors]
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = (run + num_runs) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node] = run
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                suffix = heads[run][lcp:]
                other_suffix = heads[other_run][lcp:]
                loser_lcps[node] = lcp + common_prefix(suffix, other_suffix)
                if other_suffix < suffix:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    order, merged_lcps, lcp = [], [], _EXHAUSTED
    for run in range(num_runs):
        winner, lcp = sift_up(run, 0)
    while lcp != _EXHAUSTED:
        order.append(cursors[winner])
        merged_lcps.append(lcp)
        cursor = cursors[winner] = cursors[winner] + 1
        if cursor == offsets[winner + 1]:
            winner, lcp = sift_up(winner, _EXHAUSTED)
        else:
            heads[winner] = heads[winner][: shared[cursor]] + tails[cursor]
            winner, lcp = sift_up(winner, shared[cursor])
    return order, merged_lcps
