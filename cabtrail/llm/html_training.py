"""Labelled pages that the main-text model learns from.

The pages are built from a rule: common layouts of articles, blogs and forums
with the parts that surround their text, in varying order and with the class
names that sites use for them, or with none.  Words are random syllables, so
the model can learn structure and shape but no vocabulary.
"""

from __future__ import annotations

import random

MENUS = (
    "<nav>{links}</nav>", "<ul class='menu'>{links}</ul>", "<div id='navigation'>{links}</div>", "<div class='breadcrumb'>{links}</div>",
    "<div>{links}</div>", "<div class='tags'>{links}</div>", "<ul role='menu'>{links}</ul>", "<div class='pagination'>{links}</div>",
)
TOPS = ("<header>{short}</header>", "<div id='header'><h1>{short}</h1></div>", "<div class='masthead'><p>{short}</p></div>", "<header><p>{text}</p>{links}</header>")
ASIDES = (
    "<aside><h3>{short}</h3><p>{text}</p></aside>", "<div class='sidebar'><h4>{short}</h4><p>{text}</p>{links}</div>", "<div class='ad'>{text}</div>",
    "<div class='advert'><p>{text}</p></div>", "<div class='sponsored'>{text}</div>", "<div class='related'>{links}</div>",
    "<div class='widget'><p>{text}</p></div>", "<div class='promo banner'>{text}</div>", "<aside>{text}</aside>",
)
NOTICES = (
    "<div class='cookie-notice'><p>{text}</p></div>", "<div id='consent'>{text} <button>{short}</button></div>", "<div class='alert'>{text}</div>",
    "<div role='dialog'><p>{text}</p></div>", "<div class='newsletter subscribe'><p>{text}</p></div>", "<div class='notice'>{text}</div>",
)
FORMS = ("<form><label>{short}</label><input><p>{text}</p></form>", "<form class='search'><p>{short}</p><button>{short}</button></form>", "<form><p>{text}</p></form>")
COMMENTS = (
    "<section class='comments'><h3>{short}</h3><p>{text}</p><p>{text}</p></section>", "<div id='comments'><div class='comment'><p>{text}</p></div><div class='comment'><p>{text}</p></div></div>",
    "<ul class='replies'><li>{text}</li><li>{text}</li></ul>", "<div class='comment-list'><article class='comment'><p>{text}</p></article></div>",
)
BOTTOMS = ("<footer>&copy; {short}</footer>", "<footer><p>{text}</p></footer>", "<div id='footer'>{links}<p>&copy; {text}</p></div>", "<div class='copyright'>&copy; {short}</div>", "<footer>{text}</footer>")
BODIES = (
    "<article>{main}</article>", "<main>{main}</main>", "<div class='content'>{main}</div>", "<div id='main'>{main}</div>", "<div class='post-body'>{main}</div>",
    "<div class='entry'>{main}</div>", "<div>{main}</div>", "<section>{main}</section>", "<td>{main}</td>", "<main><article class='story'>{main}</article></main>",
    "<div class='page'><div>{main}</div></div>",
)
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi no ko ha ri un es ar".split()


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main: set[str] = set()

    def words(self, least: int, most: int) -> str:
        pick = self.random
        words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(pick.randint(least, most))]
        return " ".join(words).capitalize()

    def sentences(self, most: int) -> str:
        return " ".join(self.words(2, 18) + self.random.choice("...?!") for _ in range(self.random.randint(1, most)))

    def part(self, layouts: tuple[str, ...]) -> str:
        links = "".join(f"<li><a href='/'>{self.words(1, 3)}</a></li>" for _ in range(self.random.randint(2, 7)))
        layout = self.random.choice(layouts)
        while "{text}" in layout:
            layout = layout.replace("{text}", self.sentences(3), 1)
        return layout.replace("{links}", f"<ul>{links}</ul>").replace("{short}", self.words(1, 5))

    def main_text(self) -> str:
        pick, html = self.random, []
        for k in range(pick.randint(1, 14)):
            tag = "h1" if k == 0 and pick.random() < 0.8 else pick.choices(["p", "h2", "li", "blockquote", "pre", "td", "div"], [30, 3, 2, 1, 1, 1, 3])[0]
            text = self.words(2, 10) if tag[0] == "h" else self.sentences(1 if pick.random() < 0.25 else 8)
            self.main.add(text)
            link = text.split(" ", 1)
            html.append(f"<{tag}>" + (f"<a href='/'>{link[0]}</a> {link[1]}" if len(link) > 1 and pick.random() < 0.1 else text) + f"</{tag}>")
            if pick.random() < 0.06:
                html.append(self.part(pick.choice([ASIDES, NOTICES, FORMS])))
        if pick.random() < 0.15:
            html.append(self.part(COMMENTS))
        return "".join(html)

    def page(self) -> str:
        pick = self.random
        before = [self.part(p) for p in (TOPS, MENUS, NOTICES, ASIDES, FORMS) if pick.random() < 0.5]
        after = [self.part(p) for p in (COMMENTS, ASIDES, MENUS, FORMS, NOTICES, BOTTOMS) if pick.random() < 0.5]
        return "<body>" + "".join(before) + pick.choice(BODIES).replace("{main}", self.main_text()) + "".join(after) + "</body>"


def labelled_pages(count: int, seed: int = 1) -> list[tuple[str, set[str]]]:
    """``count`` pages, each with the texts of the blocks that are main text."""
    pages = []
    for k in range(count):
        maker = PageMaker(seed * 1_000_003 + k)
        pages.append((maker.page(), maker.main))
    return pages
