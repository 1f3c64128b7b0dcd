"""Reference landing-zone ingestion and field extraction, using a full element tree built with html.parser."""

import json
import re
from collections import Counter
from fnmatch import fnmatchcase
from html.parser import HTMLParser
from itertools import takewhile

ROUTES = [
    ("*INFO-EMP*.html", "LINKEDIN/EMP"),
    ("*INFO-SOC*.html", "GLASSDOOR/SOC"),
    ("*AVIS-SOC*.html", "GLASSDOOR/AVI"),
]
COMPANY = "*INFO-SOC-GLASSDOOR*.html"
REVIEW = "*AVIS-SOC-GLASSDOOR*.html"
JOB = "*INFO-EMP-LINKEDIN*.html"
PAGE_TYPES = {COMPANY: "GLASSDOOR_SOC", REVIEW: "GLASSDOOR_AVIS", JOB: "LINKEDIN_EMP"}


class HtmlNode:
    def __init__(self, tag, attributes):
        self.tag, self.children, self.code = tag, [], ""
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def elements(self):
        for child in self.children:
            if isinstance(child, HtmlNode):
                yield child
                yield from child.elements()

    def find_all(self, tag, classes=None):
        def matches_classes(node):
            node_classes = node.attributes.get("class", "").split()
            return (
                classes is None
                or classes in node_classes
                or classes == " ".join(node_classes)
            )

        return [
            node
            for node in self.elements()
            if node.tag == tag and matches_classes(node)
        ]

    def pieces(self):
        return [
            fragment
            for child in self.children
            for fragment in (child.pieces() if isinstance(child, HtmlNode) else [child])
        ]


class HtmlTreeParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = HtmlNode("", [])
        self.open, self.everything = [self.root], []
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        node = HtmlNode(tag, attrs)
        self.open[-1].children.append(node)
        if tag not in ("br", "meta", "img", "hr", "input", "link"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.everything.append(data)
        if self.open[-1].tag in ("script", "style"):
            self.open[-1].code += data
        else:
            self.open[-1].children.append(data)

    def handle_comment(self, data):
        self.everything.append(data)


def text(node):
    return "".join(node.pieces())


def tight(node):
    return "".join(fragment.strip() for fragment in node.pieces())


def read_node_at(nodes, index=0, read=text):
    return read(nodes[index]) if len(nodes) > index else None


def job_fields(html):
    root = HtmlTreeParser(html).root
    scripts = [
        node
        for node in root.find_all("script")
        if node.attributes.get("type") == "application/ld+json"
    ]
    try:
        date_posted = json.loads(scripts[0].code)["datePosted"]
    except (LookupError, TypeError, ValueError):
        date_posted = None
    return {
        "libelle_emploi": read_node_at(root.find_all("h1", "topcard__title")),
        "entreprise": read_node_at(root.find_all("span", "topcard__flavor")),
        "ville": read_node_at(
            root.find_all("span", "topcard__flavor topcard__flavor--bullet")
        ),
        "texte": read_node_at(
            root.find_all("div", "description__text description__text--rich")
        ),
        "niveau_hierarchique": read_node_at(
            root.find_all("span", "job-criteria__text job-criteria__text--criteria")
        ),
        "date_posted": date_posted if isinstance(date_posted, str) else None,
    }


def company_fields(html):
    def get_span_text(node):
        children = (
            read_node_at(node.find_all("span"), read=lambda span: span.children) or []
        )
        return (
            "".join(takewhile(lambda child: isinstance(child, str), children)) or None
        )

    root = HtmlTreeParser(html).root
    info_blocks = root.find_all("div", "infoEntity")
    name = read_node_at(root.find_all("h1", "strong tightAll"), 0, get_span_text)
    return {"nom_entreprise": name} | {
        field: read_node_at(info_blocks, index, get_span_text)
        for field, index in [("ville", 1), ("taille", 2), ("secteur", 5)]
    }


def review_page_fields(html):
    def get_only_child_text(node):
        while isinstance(node, HtmlNode):
            node = node.children[0] if len(node.children) == 1 else ""
        return node.strip()

    tree = HtmlTreeParser(html)
    divs = tree.root.find_all("div")
    spans = tree.root.find_all("span")
    nodes_by_layout = [
        tree.root.find_all("div", "rating"),
        [node for node in divs if "ratingNum" in node.attributes.get("class", "")],
        [node for node in spans if "rating" in node.attributes.get("class", "")],
    ]
    ratings = [
        get_only_child_text(nodes[0])
        for nodes in nodes_by_layout
        if nodes and get_only_child_text(nodes[0]).replace(".", "", 1).isdigit()
    ]
    ratings += [
        match
        for fragment in tree.everything
        for match in re.findall(r"\d\.\d", fragment)
    ]
    name_nodes = [
        node
        for node in spans
        if node.attributes.get("id") == "DivisionsDropdownComponent"
    ]
    return {
        "nom_entreprise": read_node_at(name_nodes, 0, tight),
        "note_moy_entreprise": read_node_at(ratings, 0, str),
    }


def extract_review_items(html):
    for item in HtmlTreeParser(html).root.find_all("li", "empReview"):
        blocks = item.find_all(
            "div", "mt-md common__EiReviewTextStyles__allowLineBreaks"
        )
        pros_and_cons = [
            read_node_at(block.find_all("p"), 1, tight) for block in blocks
        ] + [None, None]
        yield {
            "date_avis": read_node_at(
                item.find_all("time", "date subtle small"), 0, tight
            ),
            "note_avis": read_node_at(
                item.find_all("span", "value-title"),
                0,
                lambda span: span.attributes.get("title"),
            ),
            "auteur": read_node_at(
                item.find_all("span", "authorJobTitle middle reviewer")
            ),
            "ville_auteur": read_node_at(item.find_all("span", "authorLocation")),
            "texte_avis": read_node_at(
                item.find_all("p", "mainText mb-0"), 0, lambda node: text(node).strip()
            ),
            "avantages": pros_and_cons[0],
            "inconvenients": pros_and_cons[1],
        }


def build_review_json(html):
    output_fields = [
        "date_avis",
        "note_avis",
        "texte_avis",
        "avantages",
        "inconvenients",
    ]
    items = [
        {
            key: "NULL" if item[key] is None else item[key].replace('"', "")
            for key in output_fields
        }
        for item in extract_review_items(html)
    ]
    return json.dumps(
        {f"avis_{index + 1}": item for index, item in enumerate(items)},
        ensure_ascii=False,
    )


FIELD_EXTRACTORS = {
    COMPANY: company_fields,
    REVIEW: review_page_fields,
    JOB: job_fields,
}


def matching(files, pattern):
    return [file for file in files if fnmatchcase(file["file_name"], pattern)]


def extract_page_metadata(path, html):
    """Return a page's metadata rows as (page type, field, value) tuples."""
    for pattern, page_type in PAGE_TYPES.items():
        if fnmatchcase(path, pattern):
            fields = FIELD_EXTRACTORS[pattern](html) | (
                {"avis": build_review_json(html)} if pattern == REVIEW else {}
            )
            return [(page_type, field, value) for field, value in fields.items()]
    return []


def landings(files):
    """Return (target path, source path, size in bytes) for each landed file, in id order."""
    return [
        (
            f"1_LANDING_ZONE/{folder}/{file['file_name']}",
            f"0_SOURCE_WEB/{file['file_name']}",
            len((file["html"] or "").encode()),
        )
        for pattern, folder in ROUTES
        for file in sorted(matching(files, pattern), key=lambda file: file["file_name"])
    ]


def build_curated_rows(paths, files):
    html_by_name = {file["file_name"]: file["html"] for file in files}
    pages = [
        extract_page_metadata(path, html_by_name[path.split("/")[-1]])
        for path in paths
        if path.split("/")[-1] in html_by_name
    ]
    pages = sorted(
        filter(None, pages),
        key=lambda rows: ["GLASSDOOR_SOC", "LINKEDIN_EMP", "GLASSDOOR_AVIS"].index(
            rows[0][0]
        ),
    )
    return [
        (object_id, *row) for object_id, rows in enumerate(pages, 1) for row in rows
    ]


def compute_field_coverage(files):
    page_counts, missing_counts = Counter(), Counter()
    for pattern, page_type in PAGE_TYPES.items():
        for file in matching(files, pattern):
            for field, value in FIELD_EXTRACTORS[pattern](file["html"]).items():
                page_counts[page_type, file["modified_at"].year, field] += 1
                missing_counts[page_type, file["modified_at"].year, field] += not (
                    value or ""
                ).strip()
    return [
        (*key, count, missing_counts[key], missing_counts[key] / count)
        for key, count in page_counts.items()
    ]
