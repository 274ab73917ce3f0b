"""Split web pages into text blocks, and lay out pages of known parts to learn from."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np

#: Elements whose content is never text of the page.
SKIPPED = "script|style|title|noscript|template|textarea|svg|math|iframe|object|select"
TAG = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<({SKIPPED})(?=[\s/>])(?:[^>]*/>|.*?</\1\s*>|.*)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>]++)*+|[^>]*)(?:>|$)"
    r"|<[!?/][^>]*(?:>|$)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: An element of these ends an open one of the same kind.
SELF_ENDING = set("p li dt dd tr td th option".split())
CONTAINERS = set("ul ol dl table div section article body".split())


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # names of the elements around it and of their classes
    linked: float  # share of its characters inside links


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    stack: list[tuple[str, tuple[str, ...]]] = []
    blocks: list[Block] = []
    pieces: list[str] = []
    links = linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            path = tuple(name for _, names in stack for name in names)
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    for match in TAG.finditer(page):
        if match.start() > at:
            pieces.append(page[at : match.start()])
            linked += (match.start() - at) * (links > 0)
        at = match.end()
        name = (match[3] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if match[2] else 1
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        flush()
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in EMPTY and not match[0].endswith("/>"):
            if name in SELF_ENDING:
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in CONTAINERS:
                        break
                    if stack[i][0] == name:
                        del stack[i:]
                        break
            words = WORD.findall(" ".join("".join(m) for m in NAMES.findall(match[4])).lower()) if match[4] else []
            stack.append((name, (name, *("." + w for w in words))))
    pieces.append(page[at:])
    flush()
    return blocks


# Names that sites give to the parts of a page, and phrases found in them.
PARTS = {
    "menu": ("nav", "nav menu navbar navigation topnav links breadcrumb breadcrumbs", "Home|About|Contact|News|Products|Log in|Sign up|Search|Archive|Help"),
    "header": ("header", "header masthead banner top site branding logo", "Welcome to|The daily|Official site|Skip to content|Subscribe"),
    "footer": ("footer", "footer bottom copyright legal site colophon", "© 2020|All rights reserved|Privacy policy|Terms of use|Imprint|Powered by"),
    "sidebar": ("aside", "sidebar widget related aside recommended popular secondary rail", "Related articles|Most read|You may also like|Popular posts|Tags|Recent posts"),
    "advert": ("div", "ad ads advert advertisement sponsored promo banner sponsor", "Advertisement|Buy now|Save 50%|Free trial|Sponsored|Order today"),
    "notice": ("div", "cookie notice consent gdpr alert popup modal overlay banner", "We use cookies|Accept all|This site uses cookies to improve your experience.|Manage preferences|Please disable your ad blocker"),
    "form": ("form", "form newsletter signup subscribe search login contact", "Your e-mail|Subscribe to our newsletter|Send|Name|Password|Submit"),
    "comments": ("section", "comments comment reply discussion respond replies thread disqus", "Reply|Leave a comment|3 comments|Posted by|says:|Great post, thanks!|I disagree with this."),
    "share": ("div", "share social sharing follow buttons", "Share|Tweet|Like|Follow us|E-mail this"),
}
MAIN_NAMES = "content main article post entry body story text page".split()


class PageMaker:
    """Made-up pages whose blocks are known to be article or not."""

    def __init__(self, seed: int):
        self.rng = np.random.default_rng(seed)
        letters = list("aeioubcdfghklmnprstvwzéäöñ")
        self.words = np.array(["".join(self.rng.choice(letters, self.rng.integers(1, 11))) for _ in range(3000)])

    def chance(self, p: float) -> bool:
        return self.rng.random() < p

    def sentence(self, low: int, high: int) -> str:
        text = " ".join(self.rng.choice(self.words, self.rng.integers(low, high)))
        return text.capitalize() + ("." if self.chance(0.8) else "")

    def wrap(self, tag: str, names: list[str], inner: str) -> str:
        """An element that is named for what it is, or only by its tag, or by neither."""
        style = self.rng.random()
        tag = tag if style < 0.6 else "div"
        named = self.chance(0.5) if style < 0.6 else self.chance(0.9)
        label = f' {self.rng.choice(["class", "id"])}="{"-".join(self.rng.choice(names, self.rng.integers(1, 3)))}"' if named else ""
        return f"<{tag}{label}>{inner}</{tag}>"

    def side_part(self, kind: str) -> str:
        """A part that is not article; its blocks are marked with a leading \\x01."""
        tag, names, phrases = PARTS[kind]
        items = []
        for _ in range(self.rng.integers(1, 8)):
            text = self.rng.choice(phrases.split("|")) if self.chance(0.5) else self.sentence(1, 22 if kind in ("advert", "comments", "notice", "footer") else 8)
            if kind == "footer" and self.chance(0.3):
                text = f"© {self.rng.choice(self.words)}.{self.rng.choice(self.words)} · {self.sentence(2, 12)} {self.sentence(1, 12)}"
            items.append(f'<a href="/">\x01{text}</a>' if self.chance(0.9 if kind in ("menu", "sidebar", "share") else 0.2) else "\x01" + text)
        one = self.chance(0.35)
        if kind == "menu" or (kind in ("sidebar", "footer") and self.chance(0.5)):
            inner = "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
        else:
            inner = items[0] if one else "".join(f"<{t}>{i}</{t}>" for i in items for t in [self.rng.choice(["p", "div", "h3", "p"])])
        return self.wrap(tag, names.split(), inner)

    def article(self) -> str:
        parts = [f"<h1>{self.sentence(2, 14)}</h1>"] if self.chance(0.85) else []
        for _ in range(self.rng.integers(1, 14)):
            kind = self.rng.random()
            if kind < 0.12:  # some articles repeat a short line many times
                parts += [f"<p>{self.sentence(1, 12)}</p>"] * self.rng.integers(1, 12)
            elif kind < 0.75:
                parts.append(f"<p>{' '.join(self.sentence(2, 30) for _ in range(self.rng.integers(1, 6)))}</p>")
            elif kind < 0.83:
                parts.append(f"<h2>{self.sentence(1, 8)}</h2>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{self.sentence(2, 15)}</li>" for _ in range(self.rng.integers(2, 6))) + "</ul>")
            elif kind < 0.94:
                parts.append(f"<blockquote>{self.sentence(5, 30)}</blockquote>")
            else:
                parts.append(self.side_part(self.rng.choice(["advert", "share", "sidebar", "form"])))
        return self.wrap("article" if self.chance(0.7) else "main", MAIN_NAMES, "".join(parts))

    def page(self) -> str:
        before = [k for k in ("notice", "header", "menu", "advert", "menu", "form", "sidebar") if self.chance(0.4)]
        after = [k for k in ("share", "advert", "sidebar", "comments", "form", "footer", "notice") if self.chance(0.45)]
        parts = [*map(self.side_part, before), self.article(), *map(self.side_part, after)]
        return "<html><body>" + "".join(parts) + "</body></html>"

    def labelled(self) -> tuple[list[Block], np.ndarray]:
        blocks = page_blocks(self.page())
        main = np.array(["\x01" not in b.text for b in blocks])
        for block in blocks:
            block.text = block.text.replace("\x01", "")
        return blocks, main
