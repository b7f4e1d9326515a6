SELECT r.education_level AS EducationLevel, count(*) AS applicants,
       count(*) FILTER (WHERE contains(r.phone_number, '#')) AS junk_phones,
       count(*) FILTER (WHERE r.phone_number IS NULL) AS missing_phones,
       count(*) FILTER (WHERE c.DateOfBirth IS NULL) AS bad_birth_dates
FROM rec_text r JOIN rec c ON c.ApplicantID = r.applicant_id
GROUP BY r.education_level
