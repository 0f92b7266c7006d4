"""In-memory reference implementation for testing the distributed conversation prefix trie."""

import hashlib
from collections import defaultdict

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = """conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens
    ends_sha256""".split()


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return the ordered (role, text) pairs for each non-null conversation ID."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns.pop(None, None)
    return {
        conv_id: [turn[2:] for turn in sorted(conv_turns)]
        for conv_id, conv_turns in turns.items()
    }


def reference_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return a sorted list with one `NODE_COLUMNS` tuple per distinct prefix."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = defaultdict(int)
    n_leaves = defaultdict(int)
    saved_tokens = defaultdict(int)
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = ids_by_prefix[prefix], prefix[:-1]
        n_leaves[prefix] += not n_children[prefix]
        saved_tokens[prefix] += (
            (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
        )
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(prefix)
        )
        totals = (
            len(conv_ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
        )
        node_keys = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[parent][0] if prefix else None,
        )
        rows.append(
            (*node_keys, *totals, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
        if prefix:
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[prefix]
            saved_tokens[parent] += saved_tokens[prefix]
    return sorted(rows)
