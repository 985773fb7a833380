WITH
mode_marital AS (SELECT "marital" AS v FROM contacts WHERE "marital" IS NOT NULL GROUP BY "marital" ORDER BY count(*) DESC, "marital" LIMIT 1),
mode_education AS (SELECT "education" AS v FROM contacts WHERE "education" IS NOT NULL GROUP BY "education" ORDER BY count(*) DESC, "education" LIMIT 1),
mode_default AS (SELECT "default" AS v FROM contacts WHERE "default" IS NOT NULL GROUP BY "default" ORDER BY count(*) DESC, "default" LIMIT 1),
mode_housing AS (SELECT "housing" AS v FROM contacts WHERE "housing" IS NOT NULL GROUP BY "housing" ORDER BY count(*) DESC, "housing" LIMIT 1),
mode_loan AS (SELECT "loan" AS v FROM contacts WHERE "loan" IS NOT NULL GROUP BY "loan" ORDER BY count(*) DESC, "loan" LIMIT 1),
mode_contact AS (SELECT "contact" AS v FROM contacts WHERE "contact" IS NOT NULL GROUP BY "contact" ORDER BY count(*) DESC, "contact" LIMIT 1),
mode_poutcome AS (SELECT "poutcome" AS v FROM contacts WHERE "poutcome" IS NOT NULL GROUP BY "poutcome" ORDER BY count(*) DESC, "poutcome" LIMIT 1)
SELECT contact_id, loaded_at, coalesce("marital", (SELECT v FROM mode_marital)) AS "marital", coalesce("education", (SELECT v FROM mode_education)) AS "education", coalesce("default", (SELECT v FROM mode_default)) AS "default", coalesce("housing", (SELECT v FROM mode_housing)) AS "housing", coalesce("loan", (SELECT v FROM mode_loan)) AS "loan", coalesce("contact", (SELECT v FROM mode_contact)) AS "contact", coalesce("poutcome", (SELECT v FROM mode_poutcome)) AS "poutcome" FROM contacts
