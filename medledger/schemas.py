"""Declared schemas of the landing tables and of the warehouse tables.

Reads use these instead of whatever a file happens to carry, so a source
that drifts fails loudly at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

S, D, DB, I, L, B = T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENTS_A = _struct([
    ("extracted_on", D), ("PatientID", S), ("FirstName", S), ("LastName", S),
    ("MiddleName", S), ("SSN", S), ("PhoneNumber", S), ("Gender", S), ("DOB", D),
    ("Address", S), ("ModifiedDate", D), ("Email", S),
])

PATIENTS_B = _struct([
    ("extracted_on", D), ("ID", S), ("F_Name", S), ("L_Name", S), ("M_Name", S),
    ("SSN", S), ("PhoneNumber", S), ("Gender", S), ("DOB", D), ("Address", S),
    ("ModifiedDate", D),
])

PATIENT = _struct([
    ("PatientID", S), ("FirstName", S), ("LastName", S), ("MiddleName", S),
    ("SSN", S), ("PhoneNumber", S), ("Gender", S), ("DOB", D), ("Address", S),
    ("ModifiedDate", D),
])

TRANSACTIONS = _struct([
    ("TransactionID", S), ("EncounterID", S), ("PatientID", S), ("ProviderID", S),
    ("DeptID", S), ("VisitDate", D), ("ServiceDate", D), ("PaidDate", D),
    ("VisitType", S), ("Amount", DB), ("AmountType", S), ("PaidAmount", DB),
    ("ClaimID", S), ("PayorID", S), ("ProcedureCode", I), ("ICDCode", S),
    ("LineOfBusiness", S), ("MedicaidID", S), ("MedicareID", S),
    ("InsertDate", D), ("ModifiedDate", D),
])

CLAIM_LINES = _struct([
    ("file_name", S), ("line_no", I), ("line", S), ("file_modified", T.TimestampNTZType()),
])

CPT_CODES = _struct([("cpt_code", S), ("description", S)])

PROVIDERS = _struct([
    ("ProviderID", S), ("FirstName", S), ("LastName", S), ("Specialization", S),
    ("DeptID", S), ("NPI", L), ("source", S),
])

CLAIM_PAYMENTS = _struct([
    ("payment_id", L), ("file_name", S), ("received_on", D), ("source", S), ("ClaimID", S), ("PayorID", S),
    ("PaidDate", D), ("PaidAmount", DB),
])

DEPARTMENTS = _struct([("DeptID", S), ("Name", S)])

# Cleaned patient row (patient_transform output) and the history on top of it.
CLEAN_PATIENT = _struct([
    ("PatientID", S), ("FirstName", S), ("LastName", S), ("MiddleName", S),
    ("SSN", S), ("PhoneNumber", S), ("Gender", S), ("DOB", D), ("Address", S),
    ("ModifiedDate", D), ("source", S), ("unified_patient_id", S), ("Age", I),
    ("DataQualityFlag", I),
])

PATIENT_HISTORY = T.StructType(CLEAN_PATIENT.fields + [
    T.StructField("effective_date", D, True),
    T.StructField("expiry_date", D, True),
    T.StructField("is_current", B, True),
    T.StructField("version", I, True),
    T.StructField("patient_sk", L, True),
])

LANDING = {
    "patients_a": PATIENTS_A,
    "patients_b": PATIENTS_B,
    "transactions_a": TRANSACTIONS,
    "transactions_b": TRANSACTIONS,
    "claim_lines": CLAIM_LINES,
    "claim_payments": CLAIM_PAYMENTS,
    "cpt_codes": CPT_CODES,
    "providers": PROVIDERS,
    "departments": DEPARTMENTS,
}
