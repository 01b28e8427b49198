-- with: tx
WITH e AS (SELECT lower(trim(unified_patient_id)) AS p, EncounterID, min(VisitDate) AS a,
        greatest(min(VisitDate), coalesce(max(ServiceDate), min(VisitDate))) AS z
      FROM tx GROUP BY ALL HAVING bool_or(lower(trim(VisitType)) = 'inpatient')),
-- a stay begins where no other encounter of the patient reaches from an earlier day
s AS (SELECT DISTINCT p, a FROM e WHERE NOT EXISTS (
        SELECT 1 FROM e o WHERE o.p = e.p AND o.a < e.a AND o.z >= e.a)),
g AS (SELECT e.*, (SELECT max(s.a) FROM s WHERE s.p = e.p AND s.a <= e.a) AS admitted FROM e),
t AS (SELECT p, admitted, max(z) AS discharged, count(*) AS encounters FROM g GROUP BY ALL),
n AS (SELECT *, (SELECT min(o.admitted) FROM t o WHERE o.p = t.p AND o.admitted > t.admitted) - discharged AS d FROM t)
SELECT p AS patient_id, admitted, discharged, encounters, d AS days_to_next, coalesce(d <= 30, false) AS readmitted FROM n
