"""Personal data that patterns alone can tell: addresses, numbers and their checks.

Spans are (kind, start, end) in code points, end exclusive, leftmost and not overlapping within a
kind. Every pattern runs in time proportional to the text.
"""

from __future__ import annotations

import re

KINDS = ("email", "ip", "card", "phone")

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> list[tuple[int, int]]:
    """From each @, the host is matched forwards and the mailbox name followed backwards."""
    spans, last = [], 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in _MAILBOX:
            start -= 1
        if start < host.start():
            spans.append((start, host.end()))
            last = host.end()
    return spans


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def card_shaped(text: str) -> list[tuple[int, int, bool]]:
    """Numbers of 13 to 19 digits, and whether their check digit is right."""
    found = []
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19:
            found.append((m.start(), m.end(), luhn(digits)))
    return found


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """All spans, by kind as in ``KINDS`` and then by start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    spans += [("card", a, b) for a, b, right in card_shaped(text) if right]
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def write_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
