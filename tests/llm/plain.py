"""Plain versions of the conversation operators, for small inputs held in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import lru_cache

SPACES = " \t\n\x0b\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(turns: list[tuple]) -> list[tuple]:
    """(turn, role, text) by turn, null first; equal turn numbers by the digest of role and text."""
    digest = lambda t: hashlib.md5(f"{len(t[1])}:{t[1]}{t[2]}".encode()).digest()
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, digest(t)))


def repair(turns: list[tuple]) -> dict:
    """The repair of one conversation, found by trying every edit from the last turn back."""
    turns = in_order([(n, " " if r is None else r, " " if t is None else t) for n, r, t in turns])
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(at: int, place: str, inserted: int) -> tuple | None:
        found = []

        def after(cost: int, letter: str, initial: str, line: str, next_at: int, count: int) -> None:
            to = NEXT.get((place, initial))
            rest = best(next_at, to, count) if to else None
            if rest:
                found.append((cost + rest[0], letter + rest[1], (line, *rest[2])))

        if at == len(turns) and place in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            after(2, "I", "u", "user:", at, inserted + 1)
            after(2, "I", "a", "assistant:", at, inserted + 1)
        if at < len(turns):
            _, role, text = turns[at]
            rest = best(at + 1, place, 0)
            if rest:
                found.append((3 + rest[0], "D" + rest[1], rest[2]))
            if faults[at] in ("", "truncated"):
                extra = int(faults[at] == "truncated")
                after(extra, "K", role[:1], f"{role}:{text}", at + 1, 0)
                after(2 + extra, "R", "u", f"user:{text}", at + 1, 0)
                after(2 + extra, "R", "a", f"assistant:{text}", at + 1, 0)
        return min(found) if found else None

    cost, audit, lines = best(0, "", 0)
    numbers = {n for n, _, _ in turns if n is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": sha("\n".join(lines))}


def trie(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    """(conv_id, depth) of every node -> the other columns of the prefix trie."""
    paths = {c: tuple((r or "", t or "") for _, r, t in in_order([(n, r or "", t or "") for n, r, t in turns]))
             for c, turns in conversations.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node: tuple) -> tuple[int, int]:
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more = totals(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves or 1, saved

    return {(min(ids), len(node)): (min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals(node),
                                    sha(",".join(str(c) for c in sorted(ids) if paths[c] == node)))
            for node, ids in members.items()}
