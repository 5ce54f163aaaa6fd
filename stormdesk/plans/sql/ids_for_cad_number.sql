SELECT _id FROM docs WHERE cad_number = coalesce((SELECT min(cad_number) FROM (SELECT cad_number FROM docs WHERE cad_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)), (SELECT min(cad_number) FROM docs))
