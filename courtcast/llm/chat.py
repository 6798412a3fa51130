"""Format conversations with tool calls as canonical JSON using only Spark SQL.

Turns have ``conv_id``, ``turn``, ``role`` and ``text``. For two roles the text is a JSON object:

- ``tool_call``: ``id``, ``name``, ``arguments`` (an object or a JSON-encoded object) and
  optionally ``depends_on``, the ids of the calls whose results it needs;
- ``tool_result``: the ``id`` of its call, and ``content``.

Calls and results are joined by id. Calls are ordered after their dependencies and results after
their calls, and arguments are validated against the tool schemas. No step collects an entire
conversation.
"""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, when

from courtcast.functions import to_aliased_columns
from courtcast.llm.tool_schemas import find_schema_violations
from courtcast.operators.skew import with_row_numbers
from courtcast.session import written

MESSAGES_PER_RECORD = 512

# Approximate size of a message in narrow rows, the unit used to measure task load.
MESSAGE_ROW_WEIGHT = 20

_CALL_KEYS = ["conversation", "call_id"]
_CONVERSATION_KEY_EXPR = "struct(conv_id) AS conversation"
_MAX_TURN = 2**63 - 1


def link_messages(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link tool calls to their results, then order and validate the messages.

    Returns one row per turn: ``conv_id``, 1-based ``position``, JSON ``message`` and sorted
    ``problems``. ``tools`` maps each tool name to the JSON Schema of its arguments. Messages are
    compact JSON with sorted keys and no null fields. Turn order is preserved, except that a call
    is placed after its last dependency.

    No rows are dropped. Possible problems are ``malformed``, ``unknown_tool``, those reported by
    ``find_schema_violations``, ``duplicate_call``, ``missing_result``, ``duplicate_result``,
    ``orphan_result``, ``unknown_dependency``, ``dependency_cycle``, ``missing_role`` and
    ``missing_text``. Null turn numbers sort last, ties and duplicate rows are ordered by content,
    and all turns with a null ``conv_id`` form one conversation.
    """
    return _add_message_positions(
        _build_messages(turns, tools), turns.selectExpr(_CONVERSATION_KEY_EXPR)
    ).select("conversation.conv_id", "position", "message", "problems")


def format_conversations(
    turns: DataFrame,
    tools: Mapping[str, Mapping],
    messages_per_record: int = MESSAGES_PER_RECORD,
) -> DataFrame:
    """Format each conversation's ``link_messages`` output as a ``{"messages":[...]}`` JSON record.

    Conversations longer than ``messages_per_record`` are split into multiple records, numbered by
    a 0-based ``part``. A record may exceed that size to keep a call with its results. Each record
    has its own ``n_messages`` and distinct ``problems``, and is ``valid`` only if no record in its
    conversation has a problem.
    """
    messages = _build_messages(turns, tools)
    conversation_keys = turns.selectExpr(_CONVERSATION_KEY_EXPR)
    invalid_conversations = written(
        messages.filter("size(problems) > 0").groupBy("conversation").count()
    )
    # A call and its results are adjacent. Assign them all to the record of the first message.
    call_group_keys = "conversation, call_id, if(answered, NULL, position)"
    group_start = f"min(position) OVER (PARTITION BY {call_group_keys})"
    records = (
        _add_message_positions(messages, conversation_keys)
        .select(
            "*",
            *to_aliased_columns(
                stretch=f"({group_start} - 1) DIV {messages_per_record}"
            ),
        )
        .groupBy("conversation", "stretch")
        .agg(
            *to_aliased_columns(
                messages="sort_array(collect_list(struct(position, message, problems)))"
            )
        )
    )
    # Renumber the records, since a reused call id can span whole ``stretch`` buckets and leave gaps.
    record_weight = MESSAGE_ROW_WEIGHT * messages_per_record
    sampled_keys = conversation_keys.sample(1 / messages_per_record, seed=1)
    records = with_row_numbers(
        records, ["conversation"], ["stretch"], record_weight, sized_by=sampled_keys
    )
    return records.join(invalid_conversations, "conversation", "left").select(
        "conversation.conv_id",
        *to_aliased_columns(
            part="position - 1",
            n_messages="bigint(size(messages))",
            problems="sort_array(array_distinct(flatten(messages.problems)))",
            valid="count IS NULL",
            json="""concat('{"messages":[', array_join(messages.message, ','), ']}')""",
        ),
    )


def _add_message_positions(
    messages: DataFrame, conversation_keys: DataFrame
) -> DataFrame:
    order_by = ["place", "call_id", "is_result", "turn", "message"]
    return with_row_numbers(
        messages,
        ["conversation"],
        order_by,
        MESSAGE_ROW_WEIGHT,
        sized_by=conversation_keys,
    )


def _build_messages(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    normalized_turns = turns.selectExpr(
        _CONVERSATION_KEY_EXPR,
        f"coalesce(bigint(turn), {_MAX_TURN}) AS turn",
        "role",
        "text",
    )
    is_tool = "coalesce(role IN ('tool_call', 'tool_result'), false)"
    text_messages = normalized_turns.filter(f"NOT {is_tool}").select(
        "conversation",
        "turn",
        *to_aliased_columns(
            place=_sort_key_expr("turn", "string(NULL)"),
            message="to_json(named_struct('content', text, 'role', role))",
            problems=_problems_expr(
                missing_role="role IS NULL", missing_text="text IS NULL"
            ),
        ),
    )
    tool_messages = _link_calls_and_results(
        written(_parse_tool_messages(normalized_turns.filter(is_tool), tools))
    )
    return text_messages.unionByName(tool_messages, allowMissingColumns=True)


def _sort_key_expr(turn: str, anchor: str, depth: str = "0") -> str:
    """Build the sort key for a message ``depth`` dependencies after call ``anchor`` in ``turn``."""
    return f"named_struct('turn', {turn}, 'anchor', {anchor}, 'depth', {depth})"


def _problems_expr(**conditions: str) -> str:
    cases = ", ".join(f"if({sql}, '{name}', NULL)" for name, sql in conditions.items())
    return f"array_compact(array({cases}))"


def _parse_tool_messages(
    tool_turns: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Parse each call and result into a JSON ``message`` and its row-level ``problems``."""

    def get_field(name: str, sql_type: str = "variant") -> str:
        return f"try_variant_get(body, '$.{name}', '{sql_type}')"

    arguments = f"""if(schema_of_variant({get_field("arguments")}) = 'STRING',
        try_parse_json({get_field("arguments", "string")}),
        coalesce({get_field("arguments")}, parse_json('{{}}')))"""
    dependency_ids = f"sort_array(array_distinct(array_compact({get_field('depends_on', 'array<string>')})))"
    parsed_turns = tool_turns.selectExpr("*", "try_parse_json(text) AS body").select(
        "*",
        *to_aliased_columns(
            is_result="role = 'tool_result'",
            call_id=get_field("id", "string"),
            name=get_field("name", "string"),
            arguments=arguments,
            needs=dependency_ids,
        ),
    )
    is_malformed = f"""call_id IS NULL OR NOT is_result AND (name IS NULL OR arguments IS NULL
        OR needs IS NULL AND {get_field("depends_on", "string")} IS NOT NULL)"""
    message = f"""CASE
        WHEN {is_malformed} THEN to_json(named_struct('content', text, 'role', role))
        WHEN is_result THEN
            to_json(named_struct('content', {get_field("content")}, 'id', call_id, 'role', role))
        ELSE to_json(named_struct('arguments', arguments, 'depends_on', nullif(needs, array()),
            'id', call_id, 'name', name, 'role', role)) END"""
    problems = when(expr(is_malformed), lit(["malformed"])).when(
        col("is_result"), array()
    )
    return parsed_turns.select(
        *_CALL_KEYS,
        "turn",
        "is_result",
        "needs",
        *to_aliased_columns(message=message),
        _validate_tool_arguments(problems, tools).alias("problems"),
    )


def _validate_tool_arguments(cases: Column, tools: Mapping[str, Mapping]) -> Column:
    for name, schema in tools.items():
        cases = cases.when(
            col("name") == name, find_schema_violations(col("arguments"), schema)
        )
    return cases.otherwise(lit(["unknown_tool"]))


def _link_calls_and_results(messages: DataFrame) -> DataFrame:
    """Join calls to results, assign the ``place`` sort key and add cross-row problems."""
    messages_with_id = messages.filter("call_id IS NOT NULL")
    calls = messages_with_id.filter("NOT is_result")
    results = messages_with_id.filter("is_result")
    # Aggregate each side to one row per id first, so duplicate ids cannot fan out the join.
    call_stats = written(
        calls.groupBy(*_CALL_KEYS)
        .agg(
            *to_aliased_columns(
                calls="count(*)", own_place=_sort_key_expr("min(turn)", "call_id")
            )
        )
        .join(
            results.groupBy(*_CALL_KEYS).count().hint("shuffle_hash"),
            _CALL_KEYS,
            "full",
        )
        .withColumnRenamed("count", "results")
    )
    upstream_calls = call_stats.selectExpr(
        "conversation", "call_id AS needed", "own_place AS needed_place"
    )
    dependencies = written(
        calls.selectExpr(*_CALL_KEYS, "explode(needs) AS needed")
        .join(call_stats.select(*_CALL_KEYS, "own_place"), _CALL_KEYS)
        .join(upstream_calls, ["conversation", "needed"], "left")
    )
    reordered = _reorder_dependent_calls(dependencies)
    upstream_chains = reordered.selectExpr("conversation", "call_id AS needed", "chain")
    dependency_errors = (
        dependencies.join(upstream_chains, ["conversation", "needed"], "left")
        .select(
            *_CALL_KEYS,
            *to_aliased_columns(
                unknown="needed_place IS NULL",
                cyclic="needed = call_id OR array_contains(chain, call_id)",
            ),
        )
        .filter("unknown OR cyclic")
        .groupBy(*_CALL_KEYS)
        .agg(*to_aliased_columns(unknown="any(unknown)", cyclic="any(cyclic)"))
    )
    call_metadata = written(
        call_stats.join(reordered.drop("chain"), _CALL_KEYS, "left").join(
            dependency_errors, _CALL_KEYS, "left"
        )
    )
    problems = _problems_expr(
        duplicate_call="NOT is_result AND calls > 1",
        missing_result="NOT is_result AND calls > 0 AND results IS NULL",
        duplicate_result="is_result AND results > 1",
        orphan_result="is_result AND results > 0 AND calls IS NULL",
        unknown_dependency="NOT is_result AND unknown",
        dependency_cycle="NOT is_result AND cyclic",
    )
    return messages.join(call_metadata, _CALL_KEYS, "left").select(
        *_CALL_KEYS,
        "turn",
        "is_result",
        "message",
        *to_aliased_columns(
            answered="calls > 0 AND results > 0",
            place=f"coalesce(place, own_place, {_sort_key_expr('turn', 'call_id')})",
            problems=f"sort_array(concat(problems, {problems}))",
        ),
    )


def _reorder_dependent_calls(dependencies: DataFrame) -> DataFrame:
    """Return the calls that need reordering, with their new ``place`` and dependency ``chain``.

    Each iteration moves the dependents of the calls moved in the previous one, so the iteration
    count is the length of the longest out-of-order chain. Calls logged in order add no iterations.
    A call is never moved after a chain that already contains it, which breaks all cycles.
    """
    candidates = dependencies.selectExpr("*", "array(needed) AS chain")
    reordered = None
    for depth in count(1):
        new_sort_key = _sort_key_expr(
            "needed_place.turn", "needed_place.anchor", str(depth)
        )
        updates = candidates.filter(
            "needed_place > own_place AND NOT array_contains(chain, call_id)"
        )
        updates = updates.select(
            *_CALL_KEYS, *to_aliased_columns(place=new_sort_key), "chain"
        )
        grouped = (
            updates if reordered is None else reordered.unionByName(updates)
        ).groupBy(*_CALL_KEYS)
        reordered = grouped.agg(
            *to_aliased_columns(last="max(struct(place, chain))")
        ).select(*_CALL_KEYS, "last.*")
        reordered = written(reordered)
        frontier = reordered.filter(f"place.depth = {depth}")
        if frontier.isEmpty():
            return reordered
        frontier = frontier.select(
            "conversation",
            *to_aliased_columns(
                needed="call_id",
                needed_place="place",
                chain="array_append(chain, call_id)",
            ),
        )
        candidates = dependencies.drop("needed_place").join(
            frontier, ["conversation", "needed"]
        )
