"""Declarative state machines whose transition tables compile to column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

ANY_STATE = "*"
SAME_STATE = "="

# A transition table entry is either the next state's index or one of these sentinel values.
BLOCKED = -1
INVALID = -2


@dataclass(frozen=True)
class Transition:
    """A state transition caused by a trigger.

    Attributes:
        source: A state, a tuple of states, or ``ANY_STATE``.
        target: The next state. ``SAME_STATE`` and None leave the state unchanged.
        guard: A SQL condition on the event that must be true.
        unless: A SQL condition on the event that must not be true.
    """

    trigger: str
    source: str | tuple[str, ...]
    target: str | None
    guard: str = "true"
    unless: str = "false"

    @property
    def sources(self) -> tuple[str, ...]:
        """The source states as a tuple."""
        return (self.source,) if isinstance(self.source, str) else self.source


@dataclass(frozen=True)
class StateMachine:
    """A finite state machine that starts in its first state and applies the first matching transition."""

    states: tuple[str, ...]
    transitions: tuple[Transition, ...] = ()

    def __post_init__(self) -> None:
        if not self.states or len(set(self.states)) < len(self.states):
            raise ValueError("A machine needs at least one state, and none twice")
        sources = {
            state for transition in self.transitions for state in transition.sources
        } - {ANY_STATE}
        targets = {transition.target for transition in self.transitions} - {
            SAME_STATE,
            None,
        }
        if unknown := (sources | targets) - set(self.states):
            raise ValueError(f"Undeclared states: {', '.join(sorted(unknown))}")

    def with_cycle(
        self,
        states: Sequence[str] | None = None,
        trigger: str = "next_state",
        loop: bool = True,
        restart_at: str | None = None,
        guards: Mapping[str, str] | None = None,
    ) -> StateMachine:
        """Add a trigger that advances through the states in order, optionally looping back to ``restart_at``.

        ``guards`` maps each source state to the SQL condition an event must satisfy to leave it.
        """
        path = list(states or self.states)
        if len(path) < 2:
            raise ValueError("A cycle needs at least two states")
        if loop:
            path.append(restart_at or path[0])
        guards = guards or {}
        if unknown := set(guards) - set(path[:-1]):
            raise ValueError(f"The cycle does not leave {', '.join(sorted(unknown))}")
        return self._with(
            Transition(trigger, src, dst, guards.get(src, "true"))
            for src, dst in pairwise(path)
        )

    def with_jumps(self) -> StateMachine:
        """Add a ``to_<state>`` trigger for each state that transitions to it from any state."""
        return self._with(
            Transition(f"to_{state}", ANY_STATE, state) for state in self.states
        )

    def moves(self, trigger: Column) -> Column:
        """Return an array column of the event's transition table entries, indexed by source state."""
        return F.array(*(self._move(state, trigger) for state in self.states))

    def state_name(self, index: Column) -> Column:
        """Return the name of the state at ``index``."""
        return F.get(F.lit(list(self.states)), index)

    def _move(self, state: str, trigger: Column) -> Column:
        outgoing = [
            transition
            for transition in self.transitions
            if {state, ANY_STATE} & set(transition.sources)
        ]
        branches = [
            F.when(
                (trigger == transition.trigger)
                & F.expr(f"({transition.guard}) AND ({transition.unless}) IS NOT TRUE"),
                self.states.index(
                    state
                    if transition.target in (SAME_STATE, None)
                    else transition.target
                ),
            )
            for transition in outgoing
        ]
        return F.coalesce(
            *branches,
            F.when(
                trigger.isin([transition.trigger for transition in outgoing]), BLOCKED
            ),
            F.lit(INVALID),
        )

    def _with(self, new_transitions: Iterable[Transition]) -> StateMachine:
        return replace(self, transitions=(*self.transitions, *new_transitions))
