"""Find benchmark questions in a corpus, even where their numbers, names and units were changed.

Both sides are reduced to templates, in which such words are typed slots. Windows of the templates
are joined by hash, and windows at the same shift form an alignment of an item with a document. An
alignment counts if it fills the slots consistently, as a re-parameterised question does and an
accidental likeness does not; otherwise only its verbatim windows count. Where an item is mostly
slots, its template windows are widened, and its literal words are joined as well. All steps are
built-in expressions.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeferry.llm.documents import drop_null_ids, select_texts, sanitized_text
from lakeferry.scratch import materialize, collect_aggregates

WORD = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%\p{Sc}]"
CAPITALISED = r"^\p{Lu}.*\p{Ll}"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros yen $ € £ ¥ % percent degree degrees
""".split()
MIN_FIXED_WORDS = 4
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 160
WORD_OVERHEAD_BYTES = 36


def _build_templates(rows: DataFrame, units: Collection[str]) -> DataFrame:
    """``rows`` with their ``text`` replaced by its ``words`` and the ``template`` of as many.

    A token is a word, or a run of names or of numbers, since "Mary Ann" and "twenty-five" each fill
    one slot. ``heads`` has the number of words before each token, and then that of all words.
    ``slots_before`` counts the words in slots that precede each word and the end.
    """
    template = F.col("template")
    slot_words = [*NUMBER_WORDS, *units]

    def canonical(word: Column) -> Column:
        folded = F.lower(word)
        listed = F.when(folded.isin(NUMBER_WORDS), NUMBER).otherwise(UNIT)
        plain = F.when(word.isin(slot_words), listed).when(
            (word < ":") & (word >= "0"), NUMBER
        )
        capital = F.when(folded.isin(slot_words), listed).when(
            word.rlike(CAPITALISED), NAME
        )
        return F.when(folded == word, plain.otherwise(word)).otherwise(
            capital.otherwise(folded)
        )

    def is_head(place: Column) -> Column:
        kind = F.get(template, place)
        return F.when(
            kind == F.get(template, place - 1), ~kind.isin(NUMBER, NAME)
        ).otherwise(True)

    def is_slot_or_end(place: Column) -> Column:
        return F.coalesce(F.get(template, place).startswith("<"), F.lit(True))

    def previous_slot(count: Column) -> Column:
        return F.coalesce(F.get("slots", count - 1), F.lit(-1))

    def heads_up_to(slot: Column, count: Column) -> Column:
        since = F.sequence(previous_slot(count) + 1, slot)
        return F.when(is_head(slot), since).otherwise(F.array())

    def counts_up_to(slot: Column, count: Column) -> Column:
        return F.array_repeat(count, slot - previous_slot(count))

    places = F.sequence(F.lit(0), F.size(template))
    return (
        rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
        .withColumn("template", F.transform("words", canonical))
        .withColumn("slots", F.filter(places, is_slot_or_end))
        .withColumn("heads", F.flatten(F.transform("slots", heads_up_to)))
        .withColumn("slots_before", F.flatten(F.transform("slots", counts_up_to)))
        .drop("text", "slots")
    )


def _extract_windows(spans: DataFrame, window: int, side: str) -> DataFrame:
    """The ``key`` and ``fixed_words`` of the window that each row's ``start`` and ``width`` give.

    Both count words if the window ``is_literal``, and tokens otherwise. The window's own words and
    heads are named after ``side``.
    """
    start = F.col("start")
    width = F.col("width")
    is_literal = F.col("is_literal")
    heads = F.col("heads")
    slots_before = F.col("slots_before")
    first, end = (
        F.when(is_literal, at).otherwise(heads[at]) for at in (start, start + width)
    )
    words = F.slice("words", first + 1, end - first)
    literal_key = F.xxhash64(is_literal, F.lower(F.array_join(words, " ")))
    members = (
        F.when(width > n, F.col("template")[heads[start + n]]) for n in range(window)
    )
    spelled = F.array_join(F.slice("template", first + 1, end - first), " ")
    widened = F.regexp_replace(spelled, rf"({NUMBER}|{NAME}) (?=\1)", "")
    template_key = F.when(width > window, F.xxhash64(widened)).otherwise(
        F.xxhash64(*members)
    )
    own_heads = F.slice(heads, start + 1, width + 1)
    return spans.withColumns(
        {
            "key": F.when(is_literal, literal_key).otherwise(template_key),
            "fixed_words": end - first - (slots_before[end] - slots_before[first]),
            side: words,
            f"{side}_heads": F.when(is_literal, F.array(first, end)).otherwise(
                own_heads
            ),
        }
    )


def _window_starts() -> Column:
    """Every place at which a window of the row's ``width`` and ``is_literal`` fits."""
    length = F.when(F.col("is_literal"), F.size("words")).otherwise(F.size("heads") - 1)
    last_start = length - F.col("width")
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _literal_windows(templates: DataFrame, window: int) -> DataFrame:
    """The runs of ``window`` words, or shorter items, that hold few fixed words."""
    width = F.least(F.size("words"), F.lit(window))
    spans = templates.withColumns({"is_literal": F.lit(True), "width": width})
    windows = _extract_windows(
        spans.withColumn("start", F.explode(_window_starts())), window, "asked"
    )
    return windows.filter(F.col("fixed_words") < MIN_FIXED_WORDS)


def _template_windows(templates: DataFrame, window: int) -> DataFrame:
    """All windows of ``window`` tokens, widened either way to enough fixed words or the item."""
    length = F.size("heads") - 1
    fixed = F.col("fixed")

    def is_fixed(place: Column) -> Column:
        return ~F.col("tokens")[place].isin(NUMBER, NAME, UNIT)

    def widenings(start: Column) -> Column:
        end = start + F.col("width")

        def fixed_before(place: Column) -> Column:
            head = F.col("heads")[place]
            return head - F.col("slots_before")[head]

        def from_fixed_word(rank: Column) -> Column:
            rank = F.least(F.greatest(rank, F.lit(0)), F.size(fixed) - MIN_FIXED_WORDS)
            first = F.when(rank >= 0, F.least(start, fixed[rank])).otherwise(0)
            last = F.when(rank >= 0, fixed[rank + MIN_FIXED_WORDS - 1] + 1).otherwise(
                length
            )
            return F.struct(
                first.alias("start"), (F.greatest(end, last) - first).alias("width")
            )

        ranks = fixed_before(start), fixed_before(end) - MIN_FIXED_WORDS
        return F.array(*map(from_fixed_word, ranks))

    # With other values, nothing would be left to know "12 + 30" or "Who wrote Emma?" by.
    has_wording = F.exists("template", lambda kind: ~kind.isin(NUMBER, UNIT))
    spans = F.array_distinct(F.flatten(F.transform(_window_starts(), widenings)))
    widened = (
        templates.withColumns(
            {"is_literal": F.lit(False), "width": F.least(length, F.lit(window))}
        )
        .withColumn("fixed", F.filter(F.sequence(F.lit(0), length), is_fixed))
        .withColumn(
            "span", F.explode(F.when(has_wording & (length >= MIN_FIXED_WORDS), spans))
        )
        .withColumns({"start": F.col("span.start"), "width": F.col("span.width")})
    )
    return _extract_windows(widened.drop("fixed", "span"), window, "asked")


def _item_windows(
    benchmark: DataFrame, window: int, units: Collection[str]
) -> DataFrame:
    """The windows of each item, as written and as it reads once its capitals are lost.

    A window ``is_vague`` if it has no fixed word, or too few even with each number and unit counted
    as half of one.
    """
    spellings = F.array_distinct(F.array(sanitized_text(), F.lower(sanitized_text())))
    items = benchmark.filter(
        F.col("item_id").isNotNull() & sanitized_text().rlike(WORD)
    )
    items = items.select("item_id", F.explode(spellings).alias("text")).distinct()
    templates = _build_templates(
        items.withColumn("spelling", F.xxhash64("text")), units
    )
    at_heads = F.transform("heads", lambda head: F.get("template", head))
    templates = templates.withColumn("tokens", at_heads)
    windows = _template_windows(templates, window).unionByName(
        _literal_windows(templates, window)
    )
    tokens = F.slice("tokens", F.col("start") + 1, "width")
    fixed_words = F.col("fixed_words")
    kinds = F.when(F.col("is_literal"), F.array()).otherwise(tokens)
    quantities = F.size(F.filter(kinds, lambda kind: kind.isin(NUMBER, UNIT)))
    return windows.select(
        "key",
        "item_id",
        "spelling",
        "is_literal",
        "width",
        "fixed_words",
        ((fixed_words == 0) | (fixed_words + quantities / 2 < MIN_FIXED_WORDS)).alias(
            "is_vague"
        ),
        F.size("words").alias("item_words"),
        F.col("start").alias("item_start"),
        kinds.alias("kinds"),
        "asked",
        "asked_heads",
    )


def _doc_windows(
    docs: DataFrame, shapes: Sequence[Row], window: int, units: Collection[str]
) -> DataFrame:
    """The windows of each of ``shapes``, which are pairs of ``is_literal`` and ``width``.

    An item's literal and widened windows hold few fixed words, so most of prose needs neither.
    """

    def shape(is_literal: bool, width: int) -> Column:
        most_fixed = MIN_FIXED_WORDS if is_literal or width > window else width
        fields = {"is_literal": is_literal, "width": width, "most_fixed": most_fixed}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    templates = _build_templates(
        select_texts(docs).withColumn("version", F.xxhash64("text")), units
    )
    listed = F.array(*(shape(*pair) for pair in shapes or [(False, window)]))
    spans = templates.select("*", F.inline(listed)).withColumn(
        "start", F.explode(_window_starts())
    )
    windows = _extract_windows(spans, window, "found").filter(
        F.col("fixed_words") <= F.col("most_fixed")
    )
    return windows.select("key", "doc_id", "version", "start", "found", "found_heads")


def _token_words(side: str, place: Column) -> Column:
    """The words, in lower case, of the token at ``place`` of a window."""
    heads = F.col(f"{side}_heads")
    words = F.slice(side, heads[place] - heads[0] + 1, heads[place + 1] - heads[place])
    return F.transform(words, lambda word: F.lower(word))


def _preserves_names() -> Column:
    """Whether a matched window still has the item's capitalised words."""

    def lost(kind: Column, place: Column) -> Column:
        missing = F.array_except(
            _token_words("asked", place), _token_words("found", place)
        )
        return (kind == NAME) & (F.size(missing) > 0)

    return ~F.array_contains(F.transform("kinds", lost), True)


def _slot_substitutions(kind: Column, place: Column) -> Column:
    """What the slot at ``place`` of a matched window shows: the item's values and their stand-ins.

    Runs of equal length are paired word by word. Others are one value each, less any capitalised
    words that both have, such as the one that opens the sentence. At the edge of a window the
    document may have gone on to text of its own, so a slot there is left to the windows that
    enclose it. None encloses the item's first and last, which count if their lengths agree.
    """
    asked = _token_words("asked", place)
    found = _token_words("found", place)

    def filling(old: Column, new: Column) -> Column:
        return F.struct(kind.alias("kind"), old.alias("asked"), new.alias("found"))

    def value(run: Column, other: Column) -> Column:
        return F.array_join(
            F.when(kind == NAME, F.array_except(run, other)).otherwise(run), " "
        )

    is_first = place == 0
    is_last = place == F.col("width") - 1
    opens_item = is_first & (F.col("first_word") == 0)
    closes_item = is_last & (F.col("end_word") == F.col("item_words"))
    is_enclosed = ~(is_first | is_last)
    old = value(asked, found)
    new = value(found, asked)
    is_parallel = (is_enclosed | opens_item | closes_item) & (
        F.size(asked) == F.size(found)
    )
    return (
        F.when(~kind.isin(NUMBER, NAME, UNIT), F.array())
        .when(is_parallel, F.zip_with(asked, found, filling))
        .when(is_enclosed & (old != "") & (new != ""), F.array(filling(old, new)))
        .otherwise(F.array())
    )


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Per document, item and shift, the item's matched ``windows`` and how its slots are filled.

    Each window and each distinct filling is gathered once, so a group is bounded by its item.
    A vague window is matched only if it keeps its names.
    """
    asked, found = (
        F.lower(F.concat_ws(" ", F.lit(""), side, F.lit("")))
        for side in ("asked", "found")
    )
    window = F.struct(
        "first_word", "end_word", found.contains(asked).alias("is_verbatim")
    )
    window = F.when(~F.col("is_vague") | _preserves_names(), window)
    heads = F.col("asked_heads")
    return (
        matches.withColumns(
            {"first_word": heads[0], "end_word": F.element_at(heads, -1)}
        )
        .withColumns({"shift": F.col("start") - F.col("item_start"), "window": window})
        .withColumn(
            "filling",
            F.explode_outer(F.flatten(F.transform("kinds", _slot_substitutions))),
        )
        .groupBy("doc_id", "version", "item_id", "spelling", "item_words", "shift")
        .agg(
            F.collect_set("window").alias("windows"),
            F.collect_set("filling").alias("fillings"),
        )
    )


def _is_consistent(fillings: Column) -> Column:
    """Whether each of the item's values has one replacement, and different names stay different."""

    def all_differ(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    names = F.filter(fillings, lambda filling: filling["kind"] == NAME)
    return all_differ(fillings["asked"]) & all_differ(names["found"])


def _matched_words(alignments: DataFrame) -> DataFrame:
    """Per document and spelling of an item, the words of the item in the windows that count."""
    changed = F.filter("fillings", lambda filling: filling["asked"] != filling["found"])
    return (
        alignments.withColumn("is_consistent", _is_consistent(F.col("fillings")))
        .withColumn(
            "changed", F.when(F.col("is_consistent"), F.size(changed)).otherwise(0)
        )
        .select("*", F.inline("windows"))
        .filter(F.col("is_consistent") | F.col("is_verbatim"))
        .withColumn("word", F.explode(F.sequence("first_word", F.col("end_word") - 1)))
        .groupBy("doc_id", "item_id", "spelling", "item_words")
        .agg(
            F.size(F.collect_set("word")).alias("matched_words"),
            F.max("changed").alias("changed_slots"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    units: Collection[str] = tuple(UNITS),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One row per document and item of ``benchmark`` (``item_id``, ``text``) that it contains.

    That is so if consistent alignments and verbatim windows match ``min_words`` of the item's
    words, or all of them. The columns are ``doc_id``, ``item_id``, ``matched_words``,
    ``item_words`` and ``changed_slots``, the number of the item's values that were replaced.

    Punctuation and spacing are ignored, any capitalised word is a name, and a name or number may
    be replaced by one of more or fewer words. An item shorter than ``window`` tokens is one
    window. A window with fewer than ``MIN_FIXED_WORDS`` words besides its slots is matched by its
    literal words, and by its template widened to that many or to the whole item. So an exact quote
    of an item is always found. Where even the whole template would fit unrelated text, more must
    agree: "Add 2 and 3" needs its capitalised words, or "Between 5 and 7" would be a copy. An item
    of only numbers and units, or of fewer than ``MIN_FIXED_WORDS`` tokens, needs all its words.

    Items without words or without an id are ignored.
    Repeated rows on either side change nothing, and texts that share an id are matched one by one.
    The benchmark is broadcast if it measures at most ``max_broadcast_bytes``, else shuffled.
    """
    index = materialize(_item_windows(benchmark, window, units))
    overhead = ROW_OVERHEAD_BYTES + WORD_OVERHEAD_BYTES * F.size("asked")
    row_bytes = 2 * F.octet_length(F.array_join("asked", "")) + overhead
    shapes = F.collect_set(F.struct("is_literal", "width"))
    measured = collect_aggregates(index, shapes=shapes, size=F.sum(row_bytes))
    if (measured.size or 0) <= max_broadcast_bytes:
        index = F.broadcast(index)
    matches = _doc_windows(docs, measured.shapes, window, units).join(index, "key")
    is_enough = F.col("matched_words") >= F.least("item_words", F.lit(min_words))
    matched = _matched_words(_build_alignments(matches)).filter(is_enough)
    best = F.max(F.struct("matched_words", "item_words", "changed_slots"))
    found = matched.groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "item_id", "best.*")


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``doc_id`` has no finding."""
    flagged = materialize(contamination.select("doc_id").distinct())
    rows = drop_null_ids(docs)
    return rows.join(flagged, rows["doc_id"] == flagged["doc_id"], "left_anti")
