SELECT DepartmentType, women, men,
       CASE WHEN frc = 0 THEN NULL ELSE ((frs::HUGEINT * 200 + frc) // (2 * frc::HUGEINT))::DOUBLE / 100 END AS women_avg_rating,
       CASE WHEN mrc = 0 THEN NULL ELSE ((mrs::HUGEINT * 200 + mrc) // (2 * mrc::HUGEINT))::DOUBLE / 100 END AS men_avg_rating,
       CASE WHEN frc = 0 OR mrc = 0 THEN NULL
            ELSE sign(frs * mrc - mrs * frc)
                 * ((abs(frs * mrc - mrs * frc)::HUGEINT * 200 + frc * mrc) // (2 * (frc * mrc)::HUGEINT))::DOUBLE / 100 END AS rating_gap,
       CASE WHEN women = 0 THEN NULL ELSE ((100 * fl::HUGEINT * 20 + women) // (2 * women::HUGEINT))::DOUBLE / 10 END AS women_attrition_pct,
       CASE WHEN men = 0 THEN NULL ELSE ((100 * ml::HUGEINT * 20 + men) // (2 * men::HUGEINT))::DOUBLE / 10 END AS men_attrition_pct
FROM (
    SELECT DepartmentType,
           count(*) FILTER (WHERE lower(GenderCode) = 'female') AS women,
           count(*) FILTER (WHERE lower(GenderCode) = 'male') AS men,
           count(*) FILTER (WHERE lower(GenderCode) = 'female' AND lower(EmployeeStatus) LIKE '%terminated%') AS fl,
           count(*) FILTER (WHERE lower(GenderCode) = 'male' AND lower(EmployeeStatus) LIKE '%terminated%') AS ml,
           sum(CurrentEmployeeRating) FILTER (WHERE lower(GenderCode) = 'female') AS frs,
           count(CurrentEmployeeRating) FILTER (WHERE lower(GenderCode) = 'female') AS frc,
           sum(CurrentEmployeeRating) FILTER (WHERE lower(GenderCode) = 'male') AS mrs,
           count(CurrentEmployeeRating) FILTER (WHERE lower(GenderCode) = 'male') AS mrc
    FROM emp
    GROUP BY 1
)
