"""HTML tags and keywords used to parse pages and identify their regions."""

# HTML elements that start a new block of text.
BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
""".split()

# Void elements (no end tag), raw text elements (content is not markup), and skipped elements (content is not prose).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
SKIPPED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)

# For elements with optional end tags: maps a start tag to the open elements it implicitly closes.
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tag names, ARIA roles and class or id tokens, grouped by the page region they indicate.
CONTENT, HEADER = "content", "header"
CUES = {
    CONTENT: "article content entry main post story".split(),
    HEADER: "banner hdr header logo masthead topbar".split(),
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar topnav".split(),
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal".split(),
    "sidebar": "aside complementary popular rail recommended related side sidebar teasers trending widget".split(),
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup".split(),
    "advert": "ad adbox ads adsbygoogle adv advert advertisement advertising adverts promo sponsor sponsored".split(),
    "form": "button cta form label login newsletter search signup subscribe".split(),
    "comments": "comment comments discussion disqus feedback reactions replies reply respond responses".split(),
    "sharing": "bio byline meta share sharing social tags".split(),
}

# Prefixes of class names that describe a layout or topic rather than the element itself, e.g. "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())
