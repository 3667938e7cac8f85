"""Default-risk model on Spark ML.

Preprocessing is fitted with DataFrame aggregations (exact medians, means,
population standard deviations, alphabetical category codes) and frozen into
a ``SQLTransformer`` stage, so the whole scorer (coding, imputation,
standardisation, estimator) is one persistable ``PipelineModel`` that scores
any table with a narrow, shuffle-free map.

The fitted statistics are one number per model input and one code per
category value; they are gathered on the driver like any Spark ML model's
parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import count_if, risk_band, risk_score, recommended_action
from loanlens.operators.forest import ForestClassifier
from loanlens.operators.ranks import auc_by_rank, counted_medians, exact_medians, long_form

NUMERIC_INPUTS = [
    "monto_credito",
    "plazo_meses",
    "tasa_interes_mensual",
    "valor_cuota_pactada",
    "score_interno_originacion",
    "relacion_cuota_ingreso",
    "tasa_outlier",
    "edad",
    "estrato",
    "ingreso_mensual_estimado",
    "score_externo",
    "numero_dependientes",
    "score_externo_nulo",
    "edad_sospechosa",
    "total_eventos",
    "logins",
    "pagos_fallidos",
    "pct_exitosos",
    "pct_abandonados",
    "solicitudes_soporte",
    "sesion_promedio_seg",
    "tasa_conversion_pago",
]
CATEGORICAL_INPUTS = [
    "producto_credito",
    "canal_originacion",
    "politica_aprobacion",
    "genero",
    "nivel_educativo",
    "ocupacion",
    "canal_adquisicion",
    "tiene_producto_ahorro",
    "dispositivo_principal",
]
MODEL_INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS
LABEL = "mora_30"
TARGET_TEXT = "mora_30 (mora > 30 días en primeras 6 cuotas)"
LOGISTIC_NAME = "Regresión Logística"
FOREST_NAME = "Random Forest"
MISSING_CATEGORY = "Desconocido"


# ---------------------------------------------------------------- coding


def category_text(df: DataFrame, name: str) -> Column:
    """Category as coding text: booleans 'True'/'False', null 'nan', else the string."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("nan"))


def label_encoding(dataset: DataFrame, columns: list[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """Code of every category value: 0-based rank of its text in code-point order."""
    texts = dataset.select(*[category_text(dataset, c).alias(c) for c in columns])
    long = texts.unpivot([], columns, "variable", "valor")
    counts = long.groupBy("variable", "valor").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct value of a category: a small table per variable.
    w = Window.partitionBy("variable").orderBy("valor")
    return counts.select("variable", "valor", (F.dense_rank().over(w) - 1).cast("int").alias("codigo"), "n")


def collect_codes(codes: DataFrame) -> dict[str, list[str]]:
    """The texts of every categorical input in the order of their codes, as model parameters."""
    texts = codes.groupBy("variable").agg(F.sort_array(F.collect_list(F.struct("codigo", "valor"))).alias("v"))
    return {r["variable"]: [v["valor"] for v in r["v"]] for r in texts.collect()}


def coding_stages(df: DataFrame, codes: dict[str, list[str]], null_text: str = "nan") -> list:
    """Stages that add the code of each categorical input ``c`` as ``_codigo_c``; see ``_code_sql``."""

    def text(c: str) -> str:
        # A boolean is coded as 'True' or 'False'.
        value = f"CAST(`{c}` AS STRING)"
        return f"initcap({value})" if isinstance(df.schema[c].dataType, T.BooleanType) else value

    texts = ", ".join(f"coalesce({text(c)}, '{null_text}') AS `_texto_{c}`" for c in CATEGORICAL_INPUTS)
    indexer = StringIndexerModel.from_arrays_of_labels(
        [codes.get(c) or [""] for c in CATEGORICAL_INPUTS],
        inputCols=[f"_texto_{c}" for c in CATEGORICAL_INPUTS],
        outputCols=[f"_codigo_{c}" for c in CATEGORICAL_INPUTS],
        handleInvalid="keep",
    )
    return [SQLTransformer(statement=f"SELECT *, {texts} FROM __THIS__"), indexer]


def _code_sql(name: str, codes: dict[str, list[str]]) -> str:
    """Code of a categorical input after ``coding_stages``; unseen text, indexed past the end, is 0."""
    return f"IF(`_codigo_{name}` < {len(codes.get(name, []))}, `_codigo_{name}`, 0D)"


def encode_categoricals(df: DataFrame, codes: dict[str, list[str]], null_text: str = "nan") -> DataFrame:
    """Replace each categorical input by its code (unseen text -> 0) as DOUBLE."""
    coded = PipelineModel(coding_stages(df, codes, null_text)).transform(df)
    return coded.select(*[F.expr(_code_sql(c, codes)).alias(c) if c in CATEGORICAL_INPUTS else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- statistics


def input_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median of each column over its non-null values: ``(variable, mediana)``."""
    return exact_medians(long_form(df, columns), "value", ["variable"])


def feature_medians(dataset: DataFrame) -> DataFrame:
    """Exact medians of the numeric inputs and of the categorical codes, whole dataset."""
    numeric = input_medians(dataset, NUMERIC_INPUTS)
    # The median code of a category over all rows is the median of the
    # coding table's codes weighted by how many rows hold each value.
    categorical = counted_medians(label_encoding(dataset), "codigo", "n", ["variable"])
    names = dataset.sparkSession.createDataFrame([(c,) for c in MODEL_INPUTS], "variable string")
    return names.join(F.broadcast(numeric.unionByName(categorical)), "variable", "left")


def approx_feature_medians(dataset: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate medians of the numeric inputs with relative rank error ``rank_error``.

    ``percentile_approx`` keeps a bounded sketch per input instead of every
    value, and returns an actual value of the column.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    long = long_form(dataset, NUMERIC_INPUTS).where(F.col("value").isNotNull())
    found = long.groupBy("variable").agg(F.percentile_approx("value", 0.5, accuracy).alias("mediana"))
    names = dataset.sparkSession.createDataFrame([(c,) for c in NUMERIC_INPUTS], "variable string")
    return names.join(found, "variable", "left")


def collect_medians(medians: DataFrame) -> dict[str, float | None]:
    """Per-input medians as fitted parameters (one number per model input)."""
    return {r["variable"]: r["mediana"] for r in medians.collect()}


# ---------------------------------------------------------------- split, folds, weights


def _class_ranks(dataset: DataFrame, seed: int, label: str = LABEL) -> DataFrame:
    """Rank of each credit inside its label class in a seeded hash order.

    The order depends only on (seed, credito_id), never on row order or
    partitioning.  Hashes are spread evenly, so equal slices of their range split
    a class into equal parts; a rank is the size of the slices before plus the
    position inside the slice.
    """
    slices = int(dataset.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64(F.lit(seed), F.col("credito_id"))
    keyed = dataset.where(F.col(label).isNotNull()).select("credito_id", label, order.alias("_h"))
    keyed = keyed.withColumn("_slice", F.floor((F.col("_h") / F.lit(2.0**64) + 0.5) * slices))
    by_class = Window.partitionBy(label)
    sizes = keyed.groupBy(label, "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        label,
        "_slice",
        (F.sum("_n").over(by_class.orderBy("_slice")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_class).alias("_n_class"),
    )
    inside = F.row_number().over(Window.partitionBy(label, "_slice").orderBy("_h", "credito_id")) - 1
    # One row per class and slice.
    ranked = keyed.withColumn("_inside", inside).join(F.broadcast(sizes), [label, "_slice"])
    return ranked.select("credito_id", label, (F.col("_before") + F.col("_inside")).alias("_rank"), "_n_class")


def stratified_split(dataset: DataFrame, seed: int = 42, train_share: float = 0.8, label: str = LABEL) -> DataFrame:
    """'train' for exactly round(train_share * n) credits of each class (half up), else 'test'."""
    ranked = _class_ranks(dataset, seed, label)
    n_train = F.floor(F.col("_n_class") * F.lit(train_share) + F.lit(0.5))
    return ranked.select(
        "credito_id",
        label,
        F.when(F.col("_rank") < n_train, F.lit("train")).otherwise(F.lit("test")).alias("conjunto"),
    )


def stratified_folds(dataset: DataFrame, k: int = 5, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Fold 0..k-1 per credit; within a class fold sizes differ by at most one."""
    ranked = _class_ranks(dataset, seed, label)
    return ranked.select("credito_id", label, F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold"))


def class_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight n / (2 n_class) per row (the weights of each class sum to n/2)."""
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    # One row per class.
    weighted = rows.join(F.broadcast(sizes), label, "inner").crossJoin(F.broadcast(total))
    peso = (F.col("_n") / (F.lit(2.0) * F.col("_n_c"))).alias("peso")
    return weighted.select(*rows.columns, peso)


# ---------------------------------------------------------------- standardisation


@dataclass
class ScalerStats:
    medians: dict[str, float | None]
    means: dict[str, float]
    stds: dict[str, float]


def fit_scaler(train: DataFrame, columns: list[str]) -> ScalerStats:
    """Training medians, then mean and population std of the imputed columns (std 0 -> 1)."""
    medians = collect_medians(input_medians(train, columns))
    imputed = train.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c))).alias(c) for c in columns]
    )
    row = imputed.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    means = {c: row[f"m_{c}"] for c in columns}
    stds = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in columns}
    return ScalerStats(medians, means, stds)


def _num(x: float | None) -> str:
    return "NULL" if x is None else repr(float(x)) + "D"


def _z_sql(c: str, st: ScalerStats) -> str:
    m = st.medians.get(c)
    filled = f"coalesce(CAST(`{c}` AS DOUBLE), {_num(m)}, 0D)" if m is not None else f"coalesce(CAST(`{c}` AS DOUBLE), 0D)"
    mean = st.means.get(c) or 0.0
    return f"({filled} - {_num(mean)}) / {_num(st.stds[c])}"


def standardized_features(dataset: DataFrame, split: DataFrame) -> DataFrame:
    """Long form ``(credito_id, variable, z)`` of the numeric inputs, fitted on 'train' rows."""
    train = dataset.join(split.where(F.col("conjunto") == "train").select("credito_id"), "credito_id", "left_semi")
    st = fit_scaler(train, NUMERIC_INPUTS)
    z = dataset.select("credito_id", *[F.expr(_z_sql(c, st)).alias(c) for c in NUMERIC_INPUTS])
    return z.unpivot(["credito_id"], NUMERIC_INPUTS, "variable", "z")


def preprocessing_stages(df: DataFrame, codes: dict[str, list[str]], st: ScalerStats) -> list:
    """Frozen coding, imputation and standardisation of the inputs into ``features``."""
    numeric = [f"{_z_sql(c, st)} AS `_z_{c}`" for c in NUMERIC_INPUTS]
    coded = [f"({_code_sql(c, codes)} - {_num(st.means[c])}) / {_num(st.stds[c])} AS `_z_{c}`" for c in CATEGORICAL_INPUTS]
    return [
        *coding_stages(df, codes),
        SQLTransformer(statement="SELECT *, " + ", ".join(numeric + coded) + " FROM __THIS__"),
        VectorAssembler(inputCols=[f"_z_{c}" for c in MODEL_INPUTS], outputCol="features"),
    ]


# ---------------------------------------------------------------- fitting


def fit_logistic(train: DataFrame, codes: dict[str, list[str]], C: float = 1.0, max_iter: int = 1000) -> PipelineModel:
    """L2 logistic regression with balanced class weights on standardised inputs.

    ``regParam = 1 / (C * sum of weights)`` makes Spark's weight-normalised
    objective equal to ``0.5 |w|^2 + C * sum_i w_i loss_i``.
    """
    weighted = class_weights(train)
    total_weight = float(weighted.agg(F.sum("peso")).first()[0])
    coded = encode_categoricals(train.select(*MODEL_INPUTS), codes)
    st = fit_scaler(coded, MODEL_INPUTS)
    stages = [
        *preprocessing_stages(train, codes, st),
        LogisticRegression(
            featuresCol="features",
            labelCol=LABEL,
            weightCol="peso",
            regParam=1.0 / (C * total_weight),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=1e-9,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted.withColumn(LABEL, F.col(LABEL).cast("double")))


def fit_forest(
    train: DataFrame,
    codes: dict[str, list[str]],
    medians: dict[str, float | None],
    num_trees: int = 400,
    max_depth: int = 9,
    min_leaf: int = 15,
    seed: int = 42,
) -> PipelineModel:
    """Random forest with balanced weights; missing inputs take the given (full-data) medians."""
    forest = ForestClassifier(label=LABEL, key="credito_id", num_trees=num_trees, max_depth=max_depth, min_leaf=min_leaf, seed=seed)
    return Pipeline(stages=[*preprocessing_stages(train, codes, _own_units(medians)), forest]).fit(train)


def fit_boosted(
    train: DataFrame,
    codes: dict[str, list[str]],
    medians: dict[str, float | None],
    max_depth: int,
    learning_rate: float,
    num_trees: int = 20,
    min_leaf: int = 15,
    seed: int = 42,
) -> PipelineModel:
    """Gradient-boosted trees with balanced weights; missing inputs take the given medians."""
    boosted = GBTClassifier(maxIter=num_trees, maxDepth=max_depth, stepSize=learning_rate, minInstancesPerNode=min_leaf, seed=seed)
    boosted = boosted.setFeaturesCol("features").setLabelCol(LABEL).setWeightCol("peso").setMaxBins(128)
    stages = [*preprocessing_stages(train, codes, _own_units(medians)), boosted]
    return Pipeline(stages=stages).fit(class_weights(train).withColumn(LABEL, F.col(LABEL).cast("double")))


def _own_units(medians: dict[str, float | None]) -> ScalerStats:
    """Trees take inputs in their own units: splits do not depend on scale."""
    return ScalerStats(medians=medians, means={c: 0.0 for c in MODEL_INPUTS}, stds={c: 1.0 for c in MODEL_INPUTS})


def predict_probability(model: PipelineModel, df: DataFrame, out_col: str = "p") -> DataFrame:
    """Input rows plus the class-1 probability, without the model's helper columns."""
    scored = model.transform(df)
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array(F.col("probability")).getItem(1).alias(out_col))


def test_auc(model: PipelineModel, test: DataFrame) -> DataFrame:
    return auc_by_rank(predict_probability(model, test), "p", LABEL)


# ---------------------------------------------------------------- reports


def classification_report(scored: DataFrame, prob_col: str = "p", label: str = LABEL, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Rows without a probability count as predicted 0.
    """
    pred = F.when(F.col(prob_col) >= threshold, F.lit(1)).otherwise(F.lit(0))
    y = F.col(label)
    c = scored.select(y.alias("y"), pred.alias("yhat")).agg(
        count_if((F.col("y") == 1) & (F.col("yhat") == 1)).alias("tp"),
        count_if((F.col("y") == 0) & (F.col("yhat") == 1)).alias("fp"),
        count_if((F.col("y") == 1) & (F.col("yhat") == 0)).alias("fn"),
        count_if((F.col("y") == 0) & (F.col("yhat") == 0)).alias("tn"),
    )

    def safe(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    metrics = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        n.alias("n"), safe(tp + tn, n).alias("acc"),
    )

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("clase"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("long").alias("soporte"),
        )

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1_, S1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    N, ACC = F.col("n"), F.col("acc")

    def wavg(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a * S0 + b * S1, N.cast("double")), F.lit(0.0))

    rows = F.array(
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1_, S1),
        row("accuracy", ACC, ACC, ACC, N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1_) / 2, N),
        row("weighted avg", wavg(P0, P1), wavg(R0, R1), wavg(F0, F1_), N),
    )
    return metrics.select(F.explode(rows).alias("r")).select("r.*")


def missing_inputs(max_names: int = 5) -> Column:
    """Names of the first model inputs that a row lacks."""
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MODEL_INPUTS])
    return F.slice(F.filter(missing, lambda x: x.isNotNull()), 1, max_names)


def imputed_fields(requests: DataFrame, max_names: int = 5) -> DataFrame:
    """Per request: number of supplied inputs and the first missing input names."""
    supplied = sum((F.when(F.col(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in MODEL_INPUTS), F.lit(0))
    return requests.select(
        "credito_id",
        supplied.cast("int").alias("campos_provistos"),
        missing_inputs(max_names).alias("campos_imputados"),
    )


def encode_scoring_inputs(
    requests: DataFrame, codes: dict[str, list[str]], medians: dict[str, float | None]
) -> DataFrame:
    """Complete model inputs for scoring requests, long form ``(credito_id, variable, valor, imputado)``.

    Numbers: own value, else the full-data median, else 0.  Categories: a
    null becomes 'Desconocido', then its code; text never seen in training
    codes as 0.
    """
    missing = [F.col(c).isNull().alias(f"_falta_{c}") for c in MODEL_INPUTS]
    coded = encode_categoricals(requests.select("credito_id", *MODEL_INPUTS, *missing), codes, MISSING_CATEGORY)
    values = {c: F.col(c).cast("double") for c in MODEL_INPUTS}
    values |= {c: F.coalesce(values[c], F.lit(medians.get(c)), F.lit(0.0)) for c in NUMERIC_INPUTS}
    wide = coded.select(
        "credito_id", *[F.struct(v.alias("valor"), F.col(f"_falta_{c}").alias("imputado")).alias(c) for c, v in values.items()]
    )
    long = wide.unpivot(["credito_id"], MODEL_INPUTS, "variable", "_s")
    return long.select("credito_id", "variable", "_s.valor", "_s.imputado")


def supplied_inputs(requests: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Requests with missing inputs filled the way ``encode_scoring_inputs`` does, ready for a fitted model."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)), F.lit(0.0)) for c in NUMERIC_INPUTS}
    for c in CATEGORICAL_INPUTS:
        text = F.col(c).cast("string")
        filled[c] = F.coalesce(F.initcap(text) if isinstance(requests.schema[c].dataType, T.BooleanType) else text, F.lit(MISSING_CATEGORY))
    return requests.withColumns(filled)


def score_drivers(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    """Contribution of every input to a credit's log-odds, strongest first.

    A contribution is the logistic coefficient times the standardised input.
    All of them stand in one row of the scored table, so ranking needs no shuffle.
    """
    scored = model.transform(dataset).select(
        "credito_id", vector_to_array("features").alias("z"), vector_to_array("probability")[1].alias("prob_mora")
    )
    weights = model.stages[-1].coefficients.toArray()
    drivers = F.array(
        *[F.struct((F.col("z")[i] * float(w)).alias("contribucion"), F.lit(c).alias("variable")) for i, (c, w) in enumerate(zip(MODEL_INPUTS, weights))]
    )
    strongest = F.array_sort(F.transform(drivers, lambda d: F.struct((-F.abs(d["contribucion"])).alias("o"), d["variable"].alias("variable"), d["contribucion"].alias("contribucion"))))
    return scored.select("credito_id", F.posexplode(strongest).alias("place", "d"), "prob_mora").select(
        "credito_id", (F.col("place") + 1).alias("rango"), "d.variable", "d.contribucion", "prob_mora"
    )


def group_fairness(scored: DataFrame, attributes: tuple[str, ...] = ("genero", "estrato"), rejected: str = "Muy alto") -> DataFrame:
    """Delinquency and rejection rates per group of each attribute; a null value is a group."""
    out = (F.col("banda_riesgo") == rejected).cast("int")
    rows = scored.select("mora_30", out.alias("rechazo"), *[F.col(a).cast("string").alias(a) for a in attributes])
    long = rows.unpivot(["mora_30", "rechazo"], list(attributes), "atributo", "grupo")
    return long.groupBy("atributo", "grupo").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("mora_30").alias("tasa_mora"),
        F.avg("rechazo").alias("tasa_rechazo"),
        F.avg(F.when(F.col("mora_30") == 0, F.col("rechazo"))).alias("rechazo_sin_mora"),
        F.avg(F.when(F.col("mora_30") == 1, F.col("rechazo"))).alias("rechazo_con_mora"),
    )


def score_columns(scored: DataFrame, auc: float | None, prob_col: str = "p") -> DataFrame:
    """Score presentation: rounded probability, text percent, band, 0-1000 score, action, model AUC."""
    p = F.col(prob_col)
    band = risk_band(p)
    return scored.select(
        *[c for c in scored.columns if c != prob_col],
        F.round(p, 4).alias("prob_mora"),
        F.concat(F.format_number(p * 100.0, 1), F.lit("%")).alias("prob_mora_pct"),
        band.alias("banda_riesgo"),
        risk_score(p).alias("score_riesgo"),
        recommended_action(band).alias("accion_recomendada"),
        F.lit(None if auc is None else round(float(auc), 4)).cast("double").alias("modelo_auc"),
    )


def forest_importances(model: PipelineModel, top: int = 10) -> list[tuple[int, str, float]]:
    """Top inputs by the forest's normalised impurity importance, ties by name."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    pairs = sorted(zip(MODEL_INPUTS, values), key=lambda kv: (-kv[1], kv[0]))
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs[:top])]
