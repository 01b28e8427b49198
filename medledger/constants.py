"""Names and fixed values shared by the warehouse jobs."""

import datetime as _dt

HOSPITAL_A = "hospital_a"
HOSPITAL_B = "hospital_b"

# Canonical patient layout, in output order.
PATIENT_COLUMNS = [
    "PatientID", "FirstName", "LastName", "MiddleName", "SSN",
    "PhoneNumber", "Gender", "DOB", "Address", "ModifiedDate",
]

# Hospital B's patient column names mapped to the canonical ones.
HOSPITAL_B_PATIENT_RENAMES = {
    "ID": "PatientID",
    "F_Name": "FirstName",
    "L_Name": "LastName",
    "M_Name": "MiddleName",
}

# The 21 columns of a transaction extract, in table order.
TRANSACTION_COLUMNS = [
    "TransactionID", "EncounterID", "PatientID", "ProviderID", "DeptID",
    "VisitDate", "ServiceDate", "PaidDate", "VisitType", "Amount",
    "AmountType", "PaidAmount", "ClaimID", "PayorID", "ProcedureCode",
    "ICDCode", "LineOfBusiness", "MedicaidID", "MedicareID", "InsertDate",
    "ModifiedDate",
]

# Columns of a claim file that the loader keeps, by header name.
CLAIM_FIELDS = [
    "ClaimID", "PatientID", "ServiceDate", "PaidDate", "ClaimAmount",
    "PayorID", "ClaimStatus", "Notes",
]

# Patient attributes whose change opens a new history version, in the order
# they are reported.
TRACKED_COLUMNS = [
    "Address", "PhoneNumber", "FirstName", "LastName", "MiddleName", "SSN",
    "Gender", "DOB",
]

NAME_COLUMNS = ["FirstName", "LastName", "MiddleName"]

HISTORY_COLUMNS = ["effective_date", "expiry_date", "is_current", "version", "patient_sk"]

# Open end of a current history version.
FAR_FUTURE = _dt.date(2099, 12, 31)

PATIENT_KEY = "unified_patient_id"

UNKNOWN_PROCEDURE = "Unknown Procedure"
