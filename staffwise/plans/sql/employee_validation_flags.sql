SELECT * FROM (
    SELECT e.EmpID,
           e.StartDate IS NULL AS bad_start_date,
           (coalesce(t.exit_date, '') <> '' AND e.ExitDate IS NULL) AS bad_exit_date,
           e.DOB IS NULL AS bad_dob,
           (e.EmployeeStatus IS NULL OR e.EmployeeStatus NOT IN ('Active', 'Voluntarily Terminated',
               'Terminated for Cause', 'Terminated', 'Leave of Absence', 'Future Start')) AS bad_status,
           coalesce(length(e.DepartmentType) > 60 OR length(e.PayZone) > 10 OR length(e.EmployeeStatus) > 40
                    OR length(e.PerformanceScore) > 30, false) AS too_long,
           e.CurrentEmployeeRating IS NULL AS null_rating
    FROM emp e JOIN (SELECT DISTINCT emp_id, exit_date FROM emp_text) t ON t.emp_id = e.EmpID
)
WHERE bad_start_date OR bad_exit_date OR bad_dob OR bad_status OR too_long OR null_rating
