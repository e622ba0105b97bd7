"""Record layouts, profilers and cleaning rules for the housing and shooting exports."""

from dataclasses import replace

from civicprep.operators.cleaning import CleaningConfig
from civicprep.operators.encoding import Codes
from civicprep.operators.line_profile import LineProfiler
from civicprep.operators.ragged import INDEX, Layout
from civicprep.plans.codes import CLASS_CODES, FLAG_CODES, MURDER_CODES, SEVERITY_CODES

HOUSING_HEADER = (
    "ViolationID,BuildingID,RegistrationID,BoroID,Borough,HouseNumber,LowHouseNumber,HighHouseNumber,"
    "StreetName,StreetCode,Postcode,Apartment,Story,Block,Lot,Class,InspectionDate,ApprovedDate,"
    "OriginalCertifyByDate,OriginalCorrectByDate,NewCertifyByDate,NewCorrectByDate,CertifiedDate,"
    "OrderNumber,NoticeID,Description,NoticeIssuedDate,CurrentStatusID,CurrentStatus,CurrentStatusDate,"
    "NoticeType,ViolationStatus,RentImpairing,Latitude,Longitude,CommunityBoard,CouncilDistrict,"
    "CensusTract,StructureNumber,TaxLot,Neighborhood"
)
SHOOTING_HEADER = (
    "INCIDENT_KEY,OCCUR_DATE,OCCUR_TIME,BORO,PLACE_SIDE,PRECINCT,JURISDICTION_CODE,PLACE_CLASS,PLACE_DESC,"
    "STATISTICAL_MURDER_FLAG,PERP_AGE_GROUP,PERP_SEX,PERP_RACE,VIC_AGE_GROUP,VIC_SEX,VIC_RACE,"
    "X_COORD_CD,Y_COORD_CD,Latitude,Longitude,Lon_Lat"
)

RAW_HOUSING = Layout(tuple(HOUSING_HEADER.split(",")), quoted=True)
RAW_SHOOTING = Layout(tuple(SHOOTING_HEADER.split(",")), quoted=True)

# Quote repair runs before housing lines are numbered, so every remaining comma is a field delimiter.
NUMBERED_HOUSING = Layout((INDEX, *RAW_HOUSING.columns), quoted=False)
NUMBERED_SHOOTING = replace(RAW_SHOOTING, columns=(INDEX, *RAW_SHOOTING.columns))

HOUSING_PROFILER = LineProfiler(
    NUMBERED_HOUSING,
    date_column="InspectionDate",
    coordinate_columns=("Latitude", "Longitude"),
    status_column="CurrentStatus",
)
SHOOTING_PROFILER = LineProfiler(
    NUMBERED_SHOOTING,
    date_column="OCCUR_DATE",
    coordinate_columns=("Latitude", "Longitude"),
    marker_is_coordinate=True,
    dates_in_headers=True,
)

CLEANED_HOUSING_SCHEMA = (
    "Borough string, StreetName string, Postcode string, Class int, InspectionDate string, CurrentStatus int, "
    "ViolationStatus int, RentImpairing int, Latitude string, Longitude string, POINT string"
)
CLEANED_SHOOTING_SCHEMA = (
    "OCCUR_DATE string, BORO string, STATISTICAL_MURDER_FLAG int, X_COORD_CD string, Y_COORD_CD string, "
    "Latitude string, Longitude string, Lon_Lat string"
)


def _column_names(schema: str) -> tuple[str, ...]:
    return tuple(declaration.split()[0] for declaration in schema.split(","))


CLEANED_HOUSING_COLUMNS = _column_names(CLEANED_HOUSING_SCHEMA)

SHOOTING_CLEANING_RULES = CleaningConfig(
    NUMBERED_SHOOTING,
    columns=_column_names(CLEANED_SHOOTING_SCHEMA),
    codes={"STATISTICAL_MURDER_FLAG": MURDER_CODES},
    required=("Longitude", "Lon_Lat"),
)


def build_housing_cleaning_rules(severities: Codes = SEVERITY_CODES) -> CleaningConfig:
    """Build the housing cleaning rules. ``POINT`` puts latitude first, as downstream consumers expect."""
    return CleaningConfig(
        NUMBERED_HOUSING,
        columns=tuple(name for name in CLEANED_HOUSING_COLUMNS if name != "POINT"),
        codes={
            "Class": CLASS_CODES,
            "CurrentStatus": severities,
            "ViolationStatus": FLAG_CODES,
            "RentImpairing": FLAG_CODES,
        },
        required=("Latitude", "Longitude"),
        point=("Latitude", "Longitude"),
        sort_suffix=",",
    )
