"""A small synthetic training set of common page layouts, for users without labelled data.

The classifier uses only length, link and markup features, so the pages contain placeholder text.
"""

import random
import re

from pyspark.sql import DataFrame, SparkSession

# In a layout, ``[+3-9]`` is a main text block of 3 to 9 words and ``[-3-9]`` is a boilerplate block.
# A ``~`` after the sign wraps the first few words in a link, and ``@`` wraps all of them.
_PLACEHOLDER_PATTERN = re.compile(r"\[([+-])([~@]?)(\d+)-(\d+)\]")

# ``[body]`` expands to a few random body fragments, and ``[stray]`` to one boilerplate fragment.
_BODY_PARTS = (
    "<p>[+1-8]</p>",
    "<p>[+5-40]</p>",
    "<p>[+30-300]</p>",
    "<p>[+~4-12]</p>",
    "<p>[+~10-90]</p>",
    "<h2>[+1-8]</h2><p>[+3-90]</p>",
    "<h3>[+1-8]</h3><p>[+3-90]</p>",
    "<ul><li>[+1-8]</li><li>[+~4-12]</li><li>[+1-3]</li></ul>",
    "<p>[+1-90]</p><p>[+@1-9]</p><p>[+1-90]</p>",
)
_BOILERPLATE_PARTS = (
    "<div>[-1-8]</div>",
    "<p>[-8-90]</p>",
    "<p>[-~4-40]</p>",
    "<div>[-@1-9]</div>",
)

_MENU = "<ul>" + "<li>[-@1-2]</li>" * 4 + "</ul>"
_TEASERS = "<ul>" + "<li>[-@4-10]</li>" * 3 + "</ul>"
_COMMENTS = "<h3>[-1-2]</h3>" + "<div><p>[-~2-6]</p><p>[-3-90]</p></div>" * 2
_PROSE = (
    "<h1>[+3-12]</h1><p>[+25-120]</p><p>[+~30-120]</p><p>[+1-20]</p><p>[+25-150]</p>"
    "<h2>[+1-7]</h2><p>[+20-90]</p><p>[+12-60]</p>"
)

LAYOUTS = (
    # Semantic sectioning tags.
    f"<header><h1>[-1-4]</h1>[stray]</header><nav>{_MENU}</nav><article>{_PROSE}[body]</article>"
    f"<aside>[stray]{_TEASERS}</aside><footer>[stray][stray]</footer>",
    f"[stray]<nav>{_MENU}</nav>[stray]<article><h1>[+1-14]</h1>[body]</article>{_COMMENTS}[stray]",
    f"<nav>{_MENU}</nav><article>[body]</article><footer>{_MENU}</footer>",
    "<article>[body]</article>",
    f"[stray]{_MENU}<main>[body]</main>{_MENU}[stray]",
    f"<nav>{_MENU}</nav><main><h1>[+2-12]</h1><article>[body]<div class='ad'>[stray]</div>[body]"
    f"{_TEASERS}</article><section id='comments'>{_COMMENTS}</section>[stray]</main>",
    # Containers identified by class or id.
    f"<div class='cookie'>[stray]</div><div id='menu'>{_MENU}</div><div class='content'>[body]"
    f"<div class='share'>{_MENU}</div></div>[stray]<form>[stray]</form>",
    f"<div class='header'>[stray]{_MENU}</div><div>{_PROSE}</div><div class='comments'>{_COMMENTS}"
    "</div><div class='footer'>[stray]</div>",
    f"<div class='nav'>{_MENU}</div><div class='banner'>[stray]</div><div><h1>[+1-12]</h1>[body]"
    "</div><div class='sidebar'>[stray]</div><div class='footer'>[stray]</div>",
    # No sectioning tags, classes or ids.
    f"<div>[-1-9]</div>{_MENU}{_PROSE}<h3>[-1-3]</h3>{_TEASERS}<div>[-3-12]</div>",
    f"<table><tr><td>{_MENU}[-2-8]{_MENU}</td><td>{_PROSE}</td></tr><tr><td>[-@3-9]</td></tr>"
    "<tr><td>[-~4-12]</td></tr></table>",
    f"<div>[-@4-9]</div><div>[+25-200]</div>{_MENU}<div>[-2-10]</div>",
    f"{_MENU}<div>[+25-200]</div>",
    "[body]",
    "<p>[+1-30]</p>",
)


def generate_starter_examples(
    spark: SparkSession, pages_per_layout: int = 16, seed: int = 0
) -> DataFrame:
    """Generate ``html`` and ``main_text`` examples for each layout, deterministic per seed."""
    rng = random.Random(seed)
    pages = [
        _render_layout(layout, rng)
        for layout in LAYOUTS
        for _ in range(pages_per_layout)
    ]
    return spark.createDataFrame(pages, "html string, main_text string")


def _render_layout(layout: str, rng: random.Random) -> tuple[str, str]:
    main_blocks = []

    def render_block(match: re.Match) -> str:
        sign, link_mode, min_words, max_words = match.groups()
        words = [f"w{match.start()}"] * rng.randint(int(min_words), int(max_words))
        if sign == "+":
            main_blocks.append(" ".join(words))
        if link_mode:
            link_end = (
                len(words) - 1
                if link_mode == "@"
                else rng.randrange(min(6, len(words) // 2))
            )
            words[link_end] += "</a>"
            words[0] = f"<a href='/'>{words[0]}"
        return " ".join(words)

    def expand_fragments(match: re.Match) -> str:
        if match[1] == "stray":
            return rng.choice(_BOILERPLATE_PARTS)
        return "".join(rng.choices(_BODY_PARTS, k=rng.randint(1, 8)))

    return _PLACEHOLDER_PATTERN.sub(
        render_block, re.sub(r"\[(body|stray)\]", expand_fragments, layout)
    ), "\n".join(main_blocks)
