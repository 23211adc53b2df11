"""Column names and schemas of the source files and derived tables.

An *npi* identifies a clinician, a *PAC ID* a group practice and an *HCPCS code* a procedure or drug.
*CCN* and *LBN* are a hospital's number and name. All of them arrive as strings, and leading zeros are significant.
"""

SECONDARY_SPECIALTY_COLUMNS = tuple(f"secondary_specialty_{i}" for i in range(1, 5))
SPECIALTY_COLUMNS = (
    "primary_specialty",
    *SECONDARY_SPECIALTY_COLUMNS,
    "all_secondary_specialties",
)
HOSPITAL_CCN_COLUMNS = tuple(f"hospital_affiliation_ccn_{i}" for i in range(1, 6))
HOSPITAL_NAME_COLUMNS = tuple(f"hospital_affiliation_lbn_{i}" for i in range(1, 6))
PERSON_COLUMNS = (
    "last_name",
    "first_name",
    "middle_name",
    "suffix",
    "gender",
    "credential",
)
EDUCATION_COLUMNS = ("medical_school_name", "graduation_year")
ADDRESS_COLUMNS = ("line_1_street_address", "city", "state", "zip_code")

# Columns of the raw provider directory, as published.
RAW_DIRECTORY_COLUMNS = (
    "npi",
    "professional_enrollment_id",
    *PERSON_COLUMNS,
    *EDUCATION_COLUMNS,
    *SPECIALTY_COLUMNS,
    "organization_legal_name",
    "group_practice_pac_id",
    "number_of_group_practice_members",
    "line_1_street_address",
    "line_2_street_address",
    "marker_of_address_line_2_suppression",
    "city",
    "state",
    "zip_code",
    "phone_number",
    *(
        name
        for pair in zip(HOSPITAL_CCN_COLUMNS, HOSPITAL_NAME_COLUMNS)
        for name in pair
    ),
)
# The cleaned directory. A location is a unique combination of clinician, practice and address.
LOCATION_KEY = ("npi", "group_practice_pac_id", *ADDRESS_COLUMNS)
LOCATION_ATTRIBUTES = (
    *PERSON_COLUMNS,
    *EDUCATION_COLUMNS,
    *SPECIALTY_COLUMNS,
    "organization_legal_name",
    "number_of_group_practice_members",
    "line_2_street_address",
    "phone_number",
    *HOSPITAL_CCN_COLUMNS,
    *HOSPITAL_NAME_COLUMNS,
)
# The primary key documented by the directory's publisher. It is not unique in the actual files.
DOCUMENTED_DIRECTORY_KEY = (
    "npi",
    "group_practice_pac_id",
    "line_1_street_address",
    "line_2_street_address",
    "phone_number",
    "city",
    "state",
    "zip_code",
)
# Location attributes included in directory change logs.
TRACKED_ATTRIBUTES = (
    "organization_legal_name",
    "line_2_street_address",
    "phone_number",
    "primary_specialty",
)

# Billed services. A billing line is a unique combination of clinician, place of service and HCPCS code.
BILLING_LINE_KEY = ("npi", "place_of_service", "hcpcs_code")
SERVICE_LABEL_COLUMNS = ("hcpcs_description", "hcpcs_drug_indicator")
SERVICE_COUNT_COLUMNS = ("number_of_services", "number_of_medicare_beneficiaries")

# Maps normalized header names to the shorter column names used in this library.
HEADER_ALIASES = {"national_provider_identifier": "npi"}

# Required input columns for each dataset, after header normalization.
REQUIRED_COLUMNS = {
    "providers": (*LOCATION_KEY, "professional_enrollment_id", *LOCATION_ATTRIBUTES),
    "utilization": (*BILLING_LINE_KEY, *SERVICE_LABEL_COLUMNS, *SERVICE_COUNT_COLUMNS),
    "quality": ("npi", "final_mips_score"),
}

# Summary columns, grouped by dimension. The first column of each group is its identifier.
CLINICIAN_COLUMNS = (
    "npi",
    *EDUCATION_COLUMNS,
    *SPECIALTY_COLUMNS,
    *HOSPITAL_CCN_COLUMNS,
    *HOSPITAL_NAME_COLUMNS,
)
PRACTICE_COLUMNS = (
    "group_practice_pac_id",
    "private_practice_name",
    "number_of_group_practice_members",
    "line_1_street_address",
    "line_2_street_address",
    "city",
    "state",
    "zip_code",
    "phone_number",
)
PROCEDURE_COLUMNS = ("hcpcs_code", *SERVICE_LABEL_COLUMNS)
SUMMARY_ID_COLUMNS = ("npi", "group_practice_pac_id", "hcpcs_code")
SUMMARY_KEY = (
    *SUMMARY_ID_COLUMNS,
    *CLINICIAN_COLUMNS[1:],
    *PRACTICE_COLUMNS[1:],
    *SERVICE_LABEL_COLUMNS,
)

# String columns cast to integers: attributes in every summary, identifiers only in the database summary.
INTEGER_ATTRIBUTE_TYPES = {
    "graduation_year": "int",
    "number_of_group_practice_members": "int",
}
INTEGER_ID_TYPES = dict.fromkeys((*SUMMARY_ID_COLUMNS, *HOSPITAL_CCN_COLUMNS), "bigint")

# Ordering columns for changes to the same key. The highest version takes precedence.
CHANGE_VERSION_COLUMNS = ("changed_at", "update_id")

# Schemas of the streaming sources.
SERVICE_FEED_SCHEMA = """
    event_id bigint, service_at timestamp, submitted_at timestamp, beneficiary_id bigint,
    npi string, group_practice_pac_id string, state string, zip_code string,
    place_of_service string, hcpcs_code string, hcpcs_drug_indicator string, billed_units double
"""
QUALITY_UPDATES_SCHEMA = (
    "update_id bigint, changed_at timestamp, npi string, final_mips_score string"
)
