"""Reference conversation repair, using uniform-cost search for the cheapest edits that give a valid role sequence."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def detect_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        chars = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = (
            "duplicate"
            if (role, text) in seen
            else "truncated" if chars and chars[-1] not in ".!?" else None
        )
        faults.append(fault if chars else "blank")
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, edit script and output lines of the minimum-cost repair of (turn, role, text) rows."""
    faults = detect_faults(rows)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, edit_script, position, role_codes, lines = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, lines
        edits = [("I", 2, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            heapq.heappush(
                queue, (cost + 3, edit_script + "D", position + 1, role_codes, lines)
            )
            if faults[position] in (None, "truncated"):
                (_, original_role, text), penalty = (
                    rows[position],
                    faults[position] == "truncated",
                )
                edits += [
                    ("R", 2 + penalty, role, text) for role in ("user", "assistant")
                ]
                edits.append(("K", penalty, original_role or "?", text))
        for edit, edit_cost, role, text in edits:
            next_state = (
                position + (edit != "I"),
                role_codes + role[0],
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, (cost + edit_cost, edit_script + edit, *next_state))


def summarize_repair(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns = {turn for turn, _, _ in rows if turn is not None}
    fault_counts = map(detect_faults(rows).count, ("blank", "duplicate", "truncated"))
    n_invalid_transitions = sum(
        a + b not in ("su", "ua", "au")
        for a, b in pairwise((role or "")[:1] for _, role, _ in rows)
    )
    cost, edit_script, lines = find_min_cost_repair(rows)
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (
        n_missing_turns,
        *fault_counts,
        n_invalid_transitions,
        cost,
        edit_script,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def summaries(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(tuple(row))
    return [
        (conv_id, *summarize_repair(conv_rows))
        for conv_id, conv_rows in conversations.items()
    ]
