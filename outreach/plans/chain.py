"""The whole outreach chain as one lazy DataFrame graph.

``Chain`` wires the plans together from canonical inputs and one ``Settings``. Each property
is a lazy DataFrame; nothing runs until an action or a write.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from outreach.plans import doctors, masters, opportunities, targets
from outreach.rules import DEFAULT, Settings
from outreach.sources.tables import Inputs


@dataclasses.dataclass(frozen=True)
class Chain:
    inputs: Inputs
    settings: Settings = DEFAULT
    # Applied to the small intermediates that several later steps share (new buyers, the
    # target list and the targets' coverage), e.g. to write them once; identity by default,
    # which keeps the graph lazy.
    stage: Callable[[DataFrame, str], DataFrame] | None = None

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        return self.stage(df, name) if self.stage else df

    # masters
    @functools.cached_property
    def rep_master(self) -> DataFrame:
        return masters.rep_master(self.inputs.rep_roster, self.inputs.hospital_assignments,
                                  self.settings)

    @functools.cached_property
    def hospital_coverage(self) -> DataFrame:
        return masters.hospital_coverage(self.inputs.hospital_assignments,
                                         self.inputs.hospital_directory, self.settings)

    @functools.cached_property
    def purchase_labels(self) -> DataFrame:
        return masters.purchase_labels(self.inputs.plan_purchases, self.settings)

    # doctors
    @functools.cached_property
    def doctor_activity(self) -> DataFrame:
        return doctors.fixed_meetings(self.inputs.meeting_requests, self.settings)

    @functools.cached_property
    def doctor_enrichment(self) -> DataFrame:
        return doctors.doctor_enrichment(self.inputs.doctor_users, self.inputs.doctor_chats,
                                         self.inputs.meeting_requests, self.settings)

    @functools.cached_property
    def active_doctors(self) -> DataFrame:
        return doctors.active_doctors(self.doctor_enrichment, self.settings)

    # targets
    @functools.cached_property
    def new_buyers(self) -> DataFrame:
        return self._staged(
            targets.new_buyers(self.purchase_labels, self.rep_master, self.settings),
            "new_buyers")

    @functools.cached_property
    def rep_engagement(self) -> DataFrame:
        return targets.rep_engagement(self.new_buyers, self.inputs.meeting_requests,
                                      self.inputs.rep_chats, self.settings)

    @functools.cached_property
    def stalled_reps(self) -> DataFrame:
        return targets.stalled_reps(self.rep_engagement, self.settings)

    @functools.cached_property
    def recent_contacts(self) -> DataFrame:
        return targets.recent_contacts(self.inputs.contact_log, self.settings)

    @functools.cached_property
    def target_list(self) -> DataFrame:
        return self._staged(targets.target_list(self.stalled_reps, self.recent_contacts),
                            "target_list")

    # opportunities
    @functools.cached_property
    def purchased_hospital_doctors(self) -> DataFrame:
        if "doctor_enrichment" in self.__dict__:  # already built (e.g. written): reuse it
            active = self.active_doctors
        else:
            # Only doctors at the targets' hospitals can qualify, so only their events are
            # aggregated; the target list is small, so this stays a broadcast filter.
            docs = self.inputs.doctor_users
            at_targets = docs.join(self.target_list.select("hospital_id"), "hospital_id",
                                   "left_semi").select(*docs.columns)
            active = doctors.active_doctors(
                doctors.doctor_enrichment(at_targets, self.inputs.doctor_chats,
                                          self.inputs.meeting_requests, self.settings,
                                          events_of_these_only=True), self.settings)
        return opportunities.purchased_hospital_doctors(active, self.target_list)

    @functools.cached_property
    def target_coverage(self) -> DataFrame:
        return self._staged(
            opportunities.target_coverage(self.hospital_coverage, self.target_list),
            "target_coverage")

    @functools.cached_property
    def other_hospital_doctors(self) -> DataFrame:
        return opportunities.other_hospital_doctors(self.target_coverage, self.doctor_enrichment)

    @functools.cached_property
    def suggestion_candidates(self) -> DataFrame:
        return opportunities.suggestion_candidates(self.target_coverage, self.doctor_enrichment)

    @functools.cached_property
    def pattern_flags(self) -> DataFrame:
        return opportunities.pattern_flags(self.target_list,
                                           self.purchased_hospital_doctors.select("hospital_id"),
                                           self.suggestion_candidates.select("rep_id"))

    @functools.cached_property
    def opportunity_pattern(self) -> DataFrame:
        return opportunities.opportunity_pattern(
            self.target_list, self.purchased_hospital_doctors.select("hospital_id"),
            self.suggestion_candidates.select("rep_id"), self.settings)

    @functools.cached_property
    def hospital_suggestions(self) -> DataFrame:
        return opportunities.hospital_suggestions(self.opportunity_pattern,
                                                  self.suggestion_candidates, self.settings)

    def with_tables(self, **frames: DataFrame) -> "Chain":
        """A chain whose named steps are replaced by given frames (e.g. written tables)."""
        chain = Chain(self.inputs, self.settings, self.stage)
        for name, df in frames.items():
            chain.__dict__[name] = df
        return chain
