-- The four clean tables, stated in plain SQL over the raw exports
-- (employees, engagement, training, recruitment), as the cleaning jobs define them.
month_numbers(mon, m) AS (
    VALUES ('jan', 1), ('feb', 2), ('mar', 3), ('apr', 4), ('may', 5), ('jun', 6),
           ('jul', 7), ('aug', 8), ('sep', 9), ('oct', 10), ('nov', 11), ('dec', 12)
),
emp_rows AS (SELECT DISTINCT * FROM employees),
dept_freq AS (
    SELECT trim(department_type) AS raw_value, count(*) AS n
    FROM emp_rows WHERE department_type IS NOT NULL GROUP BY 1
),
dept_canon AS (
    SELECT raw_value,
           first_value(raw_value) OVER (
               PARTITION BY lower(strip_accents(rtrim(raw_value)))
               ORDER BY n DESC, raw_value ASC) AS canonical
    FROM dept_freq
),
emp_text AS (
    SELECT emp_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
           trim(start_date) AS start_date, nullif(trim(exit_date), '') AS exit_date,
           trim(title) AS title, trim(employee_status) AS employee_status,
           trim(employee_type) AS employee_type, trim(pay_zone) AS pay_zone,
           trim(department_type) AS department_type, trim(dob) AS dob,
           trim(gender_code) AS gender_code, trim(performance_score) AS performance_score,
           current_employee_rating
    FROM emp_rows
),
emp AS (
    SELECT
        e.emp_id AS EmpID,
        e.first_name AS FirstName,
        e.last_name AS LastName,
        (SELECT try_cast(printf('%04d-%02d-%02d',
                    CASE WHEN length(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3)) = 4
                         THEN CAST(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT)
                         WHEN CAST(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT) < 70
                         THEN 2000 + CAST(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT)
                         ELSE 1900 + CAST(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT) END,
                    mn.m,
                    CAST(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 1) AS INT)) AS DATE)
         FROM month_numbers mn
         WHERE regexp_full_match(e.start_date, '(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})')
           AND mn.mon = lower(regexp_extract(e.start_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 2))) AS StartDate,
        (SELECT try_cast(printf('%04d-%02d-%02d',
                    CASE WHEN length(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3)) = 4
                         THEN CAST(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT)
                         WHEN CAST(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT) < 70
                         THEN 2000 + CAST(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT)
                         ELSE 1900 + CAST(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 3) AS INT) END,
                    mn.m,
                    CAST(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 1) AS INT)) AS DATE)
         FROM month_numbers mn
         WHERE regexp_full_match(e.exit_date, '(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})')
           AND mn.mon = lower(regexp_extract(e.exit_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})$', 2))) AS ExitDate,
        e.title AS Title,
        CASE lower(e.employee_status)
            WHEN 'active' THEN 'Active'
            WHEN 'voluntarily terminated' THEN 'Voluntarily Terminated'
            WHEN 'terminated for cause' THEN 'Terminated for Cause'
            WHEN 'terminated' THEN 'Terminated'
            WHEN 'leave of absence' THEN 'Leave of Absence'
            WHEN 'future start' THEN 'Future Start'
            ELSE e.employee_status END AS EmployeeStatus,
        e.employee_type AS EmployeeType,
        e.pay_zone AS PayZone,
        coalesce(dc.canonical, e.department_type) AS DepartmentType,
        CASE WHEN regexp_full_match(e.dob, '(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})')
                  AND regexp_extract(e.dob, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 2)
                      = regexp_extract(e.dob, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 4)
             THEN try_cast(printf('%s-%02d-%02d',
                    regexp_extract(e.dob, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 5),
                    CAST(regexp_extract(e.dob, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 3) AS INT),
                    CAST(regexp_extract(e.dob, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 1) AS INT)) AS DATE)
        END AS DOB,
        e.gender_code AS GenderCode,
        e.performance_score AS PerformanceScore,
        CAST(e.current_employee_rating AS INT) AS CurrentEmployeeRating
    FROM emp_text e LEFT JOIN dept_canon dc ON dc.raw_value = e.department_type
),
eng AS (
    SELECT employee_id AS EmployeeID, trim(survey_date) AS SurveyDate,
           CAST(engagement_score AS INT) AS EngagementScore,
           CAST(satisfaction_score AS INT) AS SatisfactionScore,
           CAST(work_life_balance_score AS INT) AS WorkLifeBalanceScore
    FROM (SELECT DISTINCT * FROM engagement)
),
trn_text AS (
    SELECT employee_id, trim(training_date) AS training_date,
           trim(training_program_name) AS training_program_name,
           trim(training_type) AS training_type, trim(training_outcome) AS training_outcome,
           training_duration_days, training_cost
    FROM (SELECT DISTINCT * FROM training)
),
trn AS (
    SELECT
        t.employee_id AS EmployeeID,
        (SELECT try_cast(printf('%04d-%02d-%02d',
                    CASE WHEN CAST(regexp_extract(t.training_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 3) AS INT) < 70
                         THEN 2000 ELSE 1900 END
                      + CAST(regexp_extract(t.training_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 3) AS INT),
                    mn.m,
                    CAST(regexp_extract(t.training_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 1) AS INT)) AS DATE)
         FROM month_numbers mn
         WHERE regexp_full_match(t.training_date, '(\d{1,2})-([A-Za-z]{3})-(\d{2})')
           AND mn.mon = lower(regexp_extract(t.training_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 2))) AS TrainingDate,
        t.training_program_name AS TrainingProgramName,
        CASE lower(t.training_type) WHEN 'internal' THEN 'Internal' WHEN 'external' THEN 'External'
             ELSE t.training_type END AS TrainingType,
        CASE lower(t.training_outcome) WHEN 'passed' THEN 'Passed' WHEN 'completed' THEN 'Completed'
             WHEN 'failed' THEN 'Failed' WHEN 'incomplete' THEN 'Incomplete'
             ELSE t.training_outcome END AS TrainingOutcome,
        CAST(t.training_duration_days AS INT) AS TrainingDurationDays,
        CAST(t.training_cost AS DECIMAL(10, 2)) AS TrainingCost
    FROM trn_text t
),
rec_text AS (
    SELECT applicant_id, trim(application_date) AS application_date, trim(first_name) AS first_name,
           trim(last_name) AS last_name, trim(date_of_birth) AS date_of_birth,
           trim(phone_number) AS phone_number, trim(zip_code) AS zip_code,
           trim(education_level) AS education_level, years_of_experience, desired_salary,
           trim(job_title) AS job_title, trim(status) AS status
    FROM (SELECT DISTINCT * FROM recruitment)
),
rec AS (
    SELECT
        r.applicant_id AS ApplicantID,
        (SELECT try_cast(printf('%04d-%02d-%02d',
                    CASE WHEN CAST(regexp_extract(r.application_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 3) AS INT) < 70
                         THEN 2000 ELSE 1900 END
                      + CAST(regexp_extract(r.application_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 3) AS INT),
                    mn.m,
                    CAST(regexp_extract(r.application_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 1) AS INT)) AS DATE)
         FROM month_numbers mn
         WHERE regexp_full_match(r.application_date, '(\d{1,2})-([A-Za-z]{3})-(\d{2})')
           AND mn.mon = lower(regexp_extract(r.application_date, '^(\d{1,2})-([A-Za-z]{3})-(\d{2})$', 2))) AS ApplicationDate,
        r.first_name AS FirstName,
        r.last_name AS LastName,
        CASE WHEN regexp_full_match(r.date_of_birth, '(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})')
                  AND regexp_extract(r.date_of_birth, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 2)
                      = regexp_extract(r.date_of_birth, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 4)
             THEN try_cast(printf('%s-%02d-%02d',
                    regexp_extract(r.date_of_birth, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 5),
                    CAST(regexp_extract(r.date_of_birth, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 3) AS INT),
                    CAST(regexp_extract(r.date_of_birth, '^(\d{1,2})([/-])(\d{1,2})([/-])(\d{4})$', 1) AS INT)) AS DATE)
        END AS DateOfBirth,
        CASE WHEN NOT contains(r.phone_number, '#') THEN r.phone_number END AS PhoneNumber,
        r.zip_code AS ZipCode,
        r.education_level AS EducationLevel,
        CAST(r.years_of_experience AS INT) AS YearsOfExperience,
        CAST(r.desired_salary AS DECIMAL(10, 2)) AS DesiredSalary,
        r.job_title AS JobTitle,
        r.status AS Status
    FROM rec_text r
)
