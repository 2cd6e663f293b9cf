"""Main text of web pages by gradient-boosted trees over the nodes of the page's element tree.

Every block element gets features: text, link and tag density of its subtree, words in its tag,
class and id names and in those of its ancestors, depth, and statistics of its siblings. Boosted
trees score how likely it belongs to the article. Decoding then picks the best consistent set: a
dropped element drops everything below it, a kept one keeps the elements above it.

Pages whose markup names its parts (article, nav, footer and the like) provide the training
labels. Each of them is shown twice: once by its names and link density, once by its shape with
all names hidden. Pages that name their parts are then judged the first way, all others the
second, so one site's layout does not decide about another's that says what is what.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.storage import read_table, store
from panelspark.session import ship_package

#: Elements that only format text within a line; all others begin and end a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text: their content is skipped up to the end tag.
SILENT = frozenset("script style title textarea noscript template iframe object svg math select option button head".split())
#: Of these, the ones whose content is plain characters: without an end tag they reach to the end of the page.
RAW = frozenset("script style title textarea iframe".split())
#: Their start tag ends an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                   "main menu nav ol p pre section table ul".split())
MAIN_NAMES = frozenset("article main content post entry story text body".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
FEATURES = ("depth", "text", "own_text", "link_share", "tags_per_text", "children", "siblings", "same_siblings", "place",
            "stops", "named", "main_inside", "main_above", "side_above")
#: Columns of FEATURES that stay when a page is judged by its names, and those that are names.
BY_NAME, NAMED = (1, 2, 3, 9, 10, 11, 12, 13), (10, 11, 12, 13)

#: A quote opens a value only after an equals sign; a stray one is an ordinary character.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?/][^>]*>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.DOTALL)
#: The end tag of an option may be left out; the next option or the end of the list ends it as well.
_OPTION_END = re.compile(r"</option\b[^>]*>|(?=<(?:option|optgroup|hr|/optgroup|/select|/datalist)\b)", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
_STOP = re.compile(r"[.,;:!?]")


class Node:
    """One block element: its name, the names in its attributes, and its share of the page's text."""
    __slots__ = ("tag", "parent", "names", "depth", "own", "links", "stops", "tags", "children")

    def __init__(self, tag: str, parent: int, names: frozenset, depth: int):
        self.tag, self.parent, self.names, self.depth = tag, parent, names, depth
        self.own = self.links = self.stops = self.tags = self.children = 0


def parse_page(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements of a page, parents first, and its blocks of text as (element, text) in page order."""
    nodes, blocks = [Node("html", -1, frozenset(), 0)], []
    stack, held, in_link, linked = [0], [], 0, 0
    inline_links: list[int] = []

    def end_block():
        nonlocal held, linked
        text = " ".join("".join(held).split())
        if text:
            node = nodes[stack[-1]]
            node.own += len(text)
            node.links += min(linked, len(text))
            node.stops += len(_STOP.findall(text))
            blocks.append((stack[-1], text))
        held, linked = [], 0

    at, size = 0, len(page)
    while at < size:
        tag = _TAG.search(page, at)
        text = page[at:tag.start()] if tag else page[at:]
        if text:
            text = html.unescape(text) if "&" in text else text
            held.append(text)
            linked += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name in SILENT:
            if not closing and not attributes.endswith("/"):
                end = _OPTION_END if name == "option" else re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE)
                end = end.search(page, at)
                at = end.end() if end else size if name in RAW else at
            continue
        nodes[stack[-1]].tags += 1
        if name in INLINE:
            in_link = in_link + (-1 if closing else 1) if name == "a" else in_link
            in_link = max(in_link, 0)
            continue
        if name == "br":
            held.append(" ")
            continue
        end_block()
        in_link = 0
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == name:
                    del stack[k:]
                    break
            continue
        closes = CLOSES.get(name, {"p"} if name in ENDS_P else ())
        if closes and nodes[stack[-1]].tag in closes:
            stack.pop()
        if name in VOID or name == "html":
            continue
        names = frozenset(p.lower() for m in _NAMES.findall(attributes) for p in _PART.findall("".join(m))) if "=" in attributes else frozenset()
        parent = stack[-1]
        nodes[parent].children += 1
        nodes.append(Node(name, parent, frozenset() if name == "body" else names | {name}, nodes[parent].depth + 1))
        stack.append(len(nodes) - 1)
    end_block()
    return nodes, blocks


def node_features(nodes: list[Node], named: bool | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each element, and its label by names: 1 in or around the article, 0 beside it, -1 if nothing tells.

    ``named`` chooses the view: by names, by shape, or by names if the page has telling ones.
    """
    n = len(nodes)
    parent = np.array([x.parent for x in nodes])
    side_name = np.array([not x.names.isdisjoint(SIDE_NAMES) for x in nodes])
    main = np.array([not x.names.isdisjoint(MAIN_NAMES) for x in nodes]) & ~side_name
    total = np.array([[x.own, x.links, x.tags, x.stops] for x in nodes], dtype=float)
    inside, article = main.copy(), np.array([x.tag in ("article", "main") for x in nodes]) & ~side_name
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
        inside[parent[i]] |= inside[i]
        article[parent[i]] |= article[i]
    main_above, side_above, place = main.astype(float), np.zeros(n), np.zeros(n)
    same: dict[tuple[int, str], int] = {}
    seen: dict[int, int] = {}
    for i, x in enumerate(nodes):
        above = max(parent[i], 0)
        title = "header" in x.names and main_above[above] and x.names.isdisjoint(SIDE_NAMES - {"header"})
        # A form around most of the page's text, main part included, is the page's frame.
        frame = inside[i] and 2 * total[i, 0] > total[0, 0] and x.names.isdisjoint(SIDE_NAMES - {"form"})
        side_above[i] = max(side_name[i] and not article[i] and not title and not frame, side_above[above])
        main_above[i] = max(main[i], main_above[above])
        same[above, x.tag] = same.get((above, x.tag), 0) + 1
        place[i] = seen[above] = seen.get(above, -1) + 1
    siblings = np.array([nodes[max(p, 0)].children for p in parent], dtype=float)
    text = total[:, 0]
    told = bool(inside[0] and side_above.any())
    label = np.where((inside | (main_above > 0)) & (side_above == 0), 1, 0) if told else np.full(n, -1)
    features = np.column_stack([
        [x.depth for x in nodes], np.log1p(text), np.log1p([x.own for x in nodes]), total[:, 1] / np.maximum(text, 1),
        total[:, 2] / np.maximum(text, 1), [x.children for x in nodes], siblings,
        [same[max(p, 0), x.tag] for p, x in zip(parent, nodes)], place / np.maximum(siblings, 1), total[:, 3] / np.maximum(text, 1),
        np.ones(n), inside, main_above, side_above])
    hidden = np.setdiff1d(np.arange(len(FEATURES)), BY_NAME) if (told if named is None else named) else np.array(NAMED)
    features[:, hidden] = 0
    return features, label


def parse_tree(text: str) -> tuple | float:
    """A regression tree from Spark's printed form, as nested (feature, threshold, left, right) or a leaf's value."""
    lines = iter([line.strip() for line in text.splitlines() if re.match(r"\s*(If|Else|Predict)", line)])

    def read():
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = read()
        next(lines)
        return int(feature), float(threshold), left, read()
    return read()


def tree_values(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    """A tree's value for each row."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, left, right = tree
    low, out = x[:, feature] <= threshold, np.empty(len(x))
    out[low], out[~low] = tree_values(left, x[low]), tree_values(right, x[~low])
    return out


def train_page_model(pages: DataFrame, max_pages: int = 1000, trees: int = 12, depth: int = 4) -> list[tuple[float, tuple | float]]:
    """Weighted trees fitted on the elements of about ``max_pages`` pages that name their parts.

    Without such pages the model is one leaf that keeps everything readable.
    """
    ship_package(pages.sparkSession)
    texts = pages.where("html IS NOT NULL").select("html")
    share = max_pages / max(texts.count(), 1)
    if share < 1:
        texts = texts.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def run(batches):
        for batch in batches:
            for page in batch.column("html"):
                nodes, _ = parse_page(page.as_py())
                for named in (True, False):
                    x, label = node_features(nodes, named)
                    told = label >= 0
                    yield pa.RecordBatch.from_arrays([pa.array(list(x[told]), pa.list_(pa.float64())), pa.array(label[told].astype(float))],
                                                     names=["x", "label"])

    rows = store(texts.mapInArrow(run, "x array<double>, label double"), "page_elements")
    if rows.select("label").distinct().count() < 2:
        return [(1.0, 1.0)]
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5).fit(
        rows.select(array_to_vector("x").alias("features"), "label"))
    return [(weight, parse_tree(tree.toDebugString)) for weight, tree in zip(model.treeWeights, model.trees)]


def consistent_choice(parent: np.ndarray, score: np.ndarray) -> np.ndarray:
    """The set of kept elements with the largest total score in which no kept element lies in a dropped one."""
    keep, drop = score.copy(), -score
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = keep >= drop
    kept[0] = True
    for i in range(1, len(parent)):
        kept[i] &= kept[parent[i]]
    return kept


def main_texts(pages: list[str], model: list[tuple[float, tuple | float]]) -> list[str]:
    """Main text of each page: its kept blocks, one per line."""
    parsed = [parse_page(page) for page in pages]
    features = [node_features(nodes)[0] for nodes, _ in parsed]
    if not features:
        return []
    x = np.concatenate(features)
    score = sum(weight * tree_values(tree, x) for weight, tree in model)
    out = []
    for (nodes, blocks), part in zip(parsed, np.split(score, np.cumsum([len(f) for f in features])[:-1])):
        kept = consistent_choice(np.array([n.parent for n in nodes]), part)
        out.append("\n".join(text for node, text in blocks if kept[node]))
    return out


def extract_main_text(pages: DataFrame, model: list[tuple[float, tuple | float]]) -> DataFrame:
    """Rows (page_id, url, text) with the article of each whole page; null and empty pages give an empty text."""
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = main_texts([page or "" for page in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                                 names=["page_id", "url", "text"])

    return rows.mapInArrow(run, rows.drop("html").schema.add("text", "string"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_page_model(pages)).withColumn("n_chars", F.length("text").cast("long"))
