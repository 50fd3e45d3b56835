"""Mappings from table columns to source field names. These are configurable because they vary by deployment."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

# The JSON field name for each column, by record type.
COMPLAINT_FIELDS = {
    "odi_number": "odiNumber",
    "manufacturer": "manufacturer",
    "crash": "crash",
    "fire": "fire",
    "number_of_injuries": "numberOfInjuries",
    "number_of_deaths": "numberOfDeaths",
    "date_of_incident": "dateOfIncident",
    "date_complaint_filed": "dateComplaintFiled",
    "vin": "vin",
    "components": "components",
    "summary": "summary",
    "products": "products",
}
RATING_FIELDS = {
    "overall_rating": "OverallRating",
    "overall_front_crash_rating": "OverallFrontCrashRating",
    "front_crash_driverside_rating": "FrontCrashDriversideRating",
    "front_crash_passengerside_rating": "FrontCrashPassengersideRating",
    "overall_side_crash_rating": "OverallSideCrashRating",
    "side_crash_driverside_rating": "SideCrashDriversideRating",
    "side_crash_passengerside_rating": "SideCrashPassengersideRating",
    "barrier_and_pole_rating_front": "combinedSideBarrierAndPoleRating-Front",
    "barrier_and_pole_rating_rear": "combinedSideBarrierAndPoleRating-Rear",
    "side_barrier_rating_overall": "sideBarrierRating-Overall",
    "rollover_rating": "RolloverRating",
    "rollover_rating2": "RolloverRating2",
    "rollover_possibility": "RolloverPossibility",
    "rollover_possibility2": "RolloverPossibility2",
    "dynamic_tip_result": "dynamicTipResult",
    "side_pole_crash_rating": "SidePoleCrashRating",
    "electronic_stability_control": "ElectronicStabilityControl",
    "forward_collision_warning": "ForwardCollisionWarning",
    "lane_departure_warning": "LaneDepartureWarning",
    "model_year": "ModelYear",
    "make": "Make",
    "model": "Model",
    "vehicle_description": "VehicleDescription",
    "vehicle_id": "VehicleId",
}
RECALL_FIELDS = {
    "manufacturer": "Manufacturer",
    "campaign_number": "CampaignNumber",
    "park_it": "parkIt",
    "park_outside": "parkOutSide",
    "report_received_date": "ReportReceivedDate",
    "component": "Component",
    "summary": "Summary",
    "consequence": "Consequence",
    "remedy": "Remedy",
    "notes": "Notes",
    "model_year": "ModelYear",
    "make": "Make",
    "model": "Model",
    "action_number": "ActionNumber",
}

# The JSON field name for each catalog column, by listing type.
LISTING_FIELDS = {"model_year": "modelYear", "make": "make", "model": "model"}
RATING_LISTING_FIELDS = {
    "model_year": "ModelYear",
    "make": "Make",
    "model": "Model",
    "vehicle_id": "VehicleId",
}
VARIANT_FIELDS = {
    "vehicle_id": "VehicleId",
    "vehicle_description": "VehicleDescription",
}

# The data dictionary field name for each column.
INVESTIGATION_FIELDS = {
    "action_number": "ACTION NUMBER",
    "make": "MAKE",
    "model": "MODEL",
    "model_year": "YEAR",
    "compname": "COMPNAME",
    "mfr_name": "MFR_NAME",
    "odate": "ODATE",
    "cdate": "CDATE",
    "campno": "CAMPNO",
    "subject": "SUBJECT",
    "summary": "SUMMARY",
}


@dataclass(frozen=True)
class FieldNames:
    """Mappings from column name to source field name for each record type."""

    complaints: Mapping[str, str] = field(default_factory=COMPLAINT_FIELDS.copy)
    ratings: Mapping[str, str] = field(default_factory=RATING_FIELDS.copy)
    recalls: Mapping[str, str] = field(default_factory=RECALL_FIELDS.copy)
    investigations: Mapping[str, str] = field(default_factory=INVESTIGATION_FIELDS.copy)
    listings: Mapping[str, str] = field(default_factory=LISTING_FIELDS.copy)
    rating_listings: Mapping[str, str] = field(
        default_factory=RATING_LISTING_FIELDS.copy
    )
    variants: Mapping[str, str] = field(default_factory=VARIANT_FIELDS.copy)

    def renamed(self, overrides: Mapping[str, str]) -> "FieldNames":
        """The same names but for some, given as in `{"recalls.campaign_number": "CampaignId"}`."""
        mappings = asdict(self)
        for target, field_name in overrides.items():
            record_type, _, column = target.partition(".")
            if column not in mappings.get(record_type, ()):
                raise ValueError(
                    f"{target} is not a column of one of: {', '.join(mappings)}"
                )
            mappings[record_type][column] = field_name
        return FieldNames(**mappings)


DEFAULT_FIELD_NAMES = FieldNames()
