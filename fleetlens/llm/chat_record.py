"""Match the tool calls and results of one record, order its messages and collect validation problems."""

import heapq
from collections import defaultdict
from collections.abc import Mapping

from fleetlens.llm import json_values

ROLES = ("system", "developer", "user", "assistant", "tool")
# Entry kinds. The last two only carry the position of an id's first call or first result.
MESSAGE = "message"
RESULT = "result"
MADE = "made"
ANSWERED = "answered"


def sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Sort a message's calls topologically, breaking ties by original order (Kahn, 1962).

    Returns the sorted calls and the calls blocked by a cycle. Dependencies on other messages are ignored.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {index_by_id[dep_id] for dep_id in call["depends_on"] if dep_id in index_by_id}
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep_index in deps:
            dependents[dep_index].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        current = heapq.heappop(ready)
        ordered.append(calls[current])
        for index in dependents[current]:
            pending_deps[index].remove(current)
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    return ordered, [
        call for call, deps in zip(calls, pending_deps, strict=True) if deps
    ]


class ChatRecord:
    """A chat record built from its entries, with results matched to calls by a hash join on call id."""

    def __init__(self, entries: list[dict], tools: Mapping[str, json_values.Schema]):
        self._tools = tools
        self._messages: list[dict] = []
        self._problems: list[tuple[int | None, str, str | None]] = []
        self._call_count = 0
        entries = sorted(entries, key=_position_key)
        self._made_at, self._answered_at = _find_first_positions(entries)
        self._results, in_place_entries = {}, []
        for entry in entries:
            call_id = entry["tool_call_id"]
            if (
                entry["kind"] == RESULT
                and call_id in self._made_at
                and self._answered_at[call_id] == _position_key(entry)
            ):
                self._results[self._made_at[call_id], call_id] = entry
            elif entry["kind"] in (MESSAGE, RESULT):
                in_place_entries.append(entry)
        self._linked_count = len(self._results)
        previous_turn = None
        for entry in in_place_entries:
            self._add_in_place(entry, previous_turn)
            previous_turn = entry["turn"]

    def summary(self) -> tuple:
        """Return the message, call and linked result counts, the problems and the serialized JSON."""
        json_text = json_values.canonical({"messages": self._messages})
        return (
            len(self._messages),
            self._call_count,
            self._linked_count,
            self._problems,
            json_text,
        )

    def _add_in_place(self, entry: dict, previous_turn: int | None) -> None:
        unlinked_code = (
            "REPEATED_RESULT"
            if entry["tool_call_id"] in self._made_at
            else "ORPHAN_RESULT"
        )
        self._note(entry, entry["kind"] == RESULT, unlinked_code, entry["tool_call_id"])
        self._note(entry, entry["turn"] is None, "MISSING_TURN")
        self._note(
            entry,
            previous_turn is not None and entry["turn"] == previous_turn,
            "TIED_TURN",
        )
        message = self._add_message(entry)
        if entry["tool_calls"]:
            self._add_calls(entry, message)
            self._check_links(entry)

    def _add_message(self, entry: dict) -> dict:
        self._note(entry, entry["role"] not in ROLES, "UNKNOWN_ROLE", entry["role"])
        self._note(
            entry, entry["text"] is None and not entry["tool_calls"], "MISSING_TEXT"
        )
        message = {"role": entry["role"], "content": entry["text"]}
        if entry["tool_call_id"] is not None:
            message["tool_call_id"] = entry["tool_call_id"]
        self._messages.append(message)
        return message

    def _add_calls(self, entry: dict, message: dict) -> None:
        ordered, blocked = sort_calls_topologically(entry["tool_calls"])
        for call in blocked:
            self._note(entry, True, "DEPENDENCY_CYCLE", call["id"])
        seen = set()
        for call in (*ordered, *blocked):
            self._call_count += 1
            self._note(entry, call["id"] is None, "MISSING_CALL_ID", call["name"])
            self._note(
                entry,
                call["id"] is not None and call["id"] in seen,
                "REPEATED_CALL_ID",
                call["id"],
            )
            seen.add(call["id"])
            formatted_call = {
                "id": call["id"],
                "name": call["name"],
                "arguments": self._arguments(entry, call),
            }
            if call["depends_on"]:
                formatted_call["depends_on"] = sorted(set(call["depends_on"]))
            message.setdefault("tool_calls", []).append(formatted_call)
            if result := self._results.pop((_position_key(entry), call["id"]), None):
                self._add_message(result)["name"] = call["name"]

    def _check_links(self, entry: dict) -> None:
        """Validate a message's calls against the rest of the conversation and record any problems."""
        position = _position_key(entry)
        made_at = self._made_at
        call_ids = {call["id"] for call in entry["tool_calls"]} - {None}
        external_deps = {
            dep_id for call in entry["tool_calls"] for dep_id in call["depends_on"]
        } - call_ids
        duplicate_ids = {call_id for call_id in call_ids if made_at[call_id] < position}
        ids_by_code = {
            "LATER_DEPENDENCY": {
                dep_id
                for dep_id in external_deps
                if made_at.get(dep_id, position) > position
            },
            "REPEATED_CALL_ID": duplicate_ids,
            "UNANSWERED_CALL": {
                call_id
                for call_id in call_ids - duplicate_ids
                if call_id not in self._answered_at
            },
            "UNKNOWN_DEPENDENCY": {
                dep_id for dep_id in external_deps if dep_id not in made_at
            },
        }
        self._problems += [
            (entry["turn"], code, call_id)
            for code, ids in ids_by_code.items()
            for call_id in sorted(ids)
        ]

    def _arguments(self, entry: dict, call: dict) -> object:
        """Parse and validate a call's arguments. Return the raw text if malformed, or an empty object if missing."""
        self._note(entry, call["name"] not in self._tools, "UNKNOWN_TOOL", call["name"])
        try:
            arguments = json_values.parse(call["arguments"] or "{}")
        except ValueError:
            self._note(entry, True, "MALFORMED_ARGUMENTS", call["id"])
            return call["arguments"]
        for violation in json_values.iter_violations(
            arguments, self._tools.get(call["name"], True)
        ):
            self._note(entry, True, "INVALID_ARGUMENTS", f"{call['id']} {violation}")
        return arguments

    def _note(
        self, entry: dict, condition: object, code: str, detail: str | None = None
    ) -> None:
        if condition:
            self._problems.append((entry["turn"], code, detail))


def _find_first_positions(
    entries: list[dict],
) -> tuple[dict[str, tuple], dict[str, tuple]]:
    """Return the first call and first result positions for each call id. ``entries`` must be sorted."""
    made_at, answered_at = {}, {}
    for entry in entries:
        if entry["kind"] == MESSAGE:
            for call in entry["tool_calls"]:
                made_at.setdefault(call["id"], _position_key(entry))
        else:
            (made_at if entry["kind"] == MADE else answered_at).setdefault(
                entry["tool_call_id"], _position_key(entry)
            )
    made_at.pop(None, None)
    return made_at, answered_at


def _position_key(entry: dict) -> tuple:
    return tuple(entry["place"].values())
